"""Log lines for the parser tests."""


def lines_df(spark, rows, lrms="PBS", host="lrms.example", site="SITE-1"):
    """Log lines as the scheduler table holds them, numbered from 1 in one file."""
    data = [(site, host, lrms, "/logs/a", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "site string, host string, lrms string, file_name string, line_no bigint, line string")
