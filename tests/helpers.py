"""Builders of small season-line tables for tests."""

from pyspark.sql import types as T

RAW = ["Div", "file_name", "line_no", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
       "AvgH", "AvgD", "AvgA"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "line_no" else T.StringType())
                           for c in RAW])


def lines(spark, rows, file_name="L1_2425.csv", div="L1"):
    """Season lines from (date, home, away, hg, ag, ftr[, odds...]) tuples."""
    out = []
    for i, r in enumerate(rows, start=1):
        date, home, away, hg, ag, ftr = r[:6]
        odds = list(r[6:9]) + [None] * (3 - len(r[6:9]))
        out.append((div, file_name, i, date, home, away, hg, ag, ftr, *odds))
    return spark.createDataFrame(out, RAW_SCHEMA)


def files_table(spark, names, header=("Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
                                      "AvgH", "AvgD", "AvgA")):
    import datetime as dt

    schema = "file_name string, Div string, header array<string>, n_lines long, loaded_at timestamp"
    rows = [(n, "L1", list(header), 0, dt.datetime(2025, 1, 1, i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schema)
