"""Records that several steps read are made once; the rows are made up for the test."""

from datetime import datetime

from gridtally.plans import publish


def _counted(spark, rows, schema):
    """The rows, and a counter of how often one was made."""
    made, table = spark.sparkContext.accumulator(0), spark.createDataFrame(rows, schema)

    def note(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    return table.mapInArrow(note, table.schema), made


def test_packing_makes_records_once(spark, monkeypatch):
    jobs, made = _counted(spark, [("S", 2024, 1, str(n), datetime(2024, 1, 2)) for n in range(5)],
                          "Site string, EndYear int, EndMonth int, LocalJobId string, EndTime timestamp_ntz")
    monkeypatch.setattr(publish, "stored_jobs", lambda *_: jobs)
    assert publish.batch_records(spark, "").first().n_records == 5
    assert made.value == 5
