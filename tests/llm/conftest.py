import pytest


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Makes a table of rows; the checkpoint folder of these tests is a fresh one unless the session names its own."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return lambda rows, schema: spark.createDataFrame(rows, schema)
