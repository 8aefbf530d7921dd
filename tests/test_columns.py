import datetime as dt
import re

from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import ingest as I


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_day_first_and_iso_dates(spark):
    got = _one(spark, C.parse_match_date("v"),
               ["09/08/25", "9/8/2025", "15/08/98", "31/02/2025", "2025-08-09", " 1/1/00 ",
                "TBC", "", None, "2025-8-9", "1/13/2025"])
    assert got == [dt.date(2025, 8, 9), dt.date(2025, 8, 9), dt.date(1998, 8, 15), None,
                   dt.date(2025, 8, 9), dt.date(2000, 1, 1), None, None, None, None, None]


def test_two_digit_year_pivot(spark):
    got = _one(spark, C.parse_match_date("v"), ["1/1/68", "1/1/69"])
    assert got == [dt.date(2068, 1, 1), dt.date(1969, 1, 1)]


def test_season_from_filename(spark):
    got = _one(spark, C.season_from_filename("v"),
               ["L1_2425.csv", "L1_2024.csv", "L1.csv", "QRX_2223_AA.csv", "X_202425.csv"])
    assert got == ["2024/2025", "2020/2024", None, "2022/2023", "2020/2024"]


def test_season_from_date(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 30),), (dt.date(2025, 7, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(C.season_from_date("d")).collect()] == \
        ["2024/2025", "2025/2026", None]


def test_missing_tokens_and_numbers(spark):
    assert _one(spark, C.present_or_null("v"), [" NA ", "n/a", "NaN", "null", "", "\t", "Team "]) == \
        [None, None, None, None, None, None, "Team "]
    assert _one(spark, C.parse_int("v"), ["2", " 3 ", "2.0", "NA", None]) == [2, 3, None, None, None]
    assert _one(spark, C.parse_decimal("v"), ["2.5", "3", "NaN", "x", ".5"]) == [2.5, 3.0, None, None, 0.5]


def test_unplayed_is_whitespace_only(spark):
    assert _one(spark, C.is_blank_result("v"), [None, " ", "\t", "", "H"]) == \
        [True, True, True, True, False]


def test_points_from_result_code_only(spark):
    df = spark.createDataFrame([("H",), ("D",), ("A",), ("X",)], "r string")
    got = df.select(C.points_for_side("r", "H"), C.points_for_side("r", "A")).collect()
    assert [tuple(r) for r in got] == [(3, 0), (1, 1), (0, 3), (None, None)]


def test_tied_probabilities(spark):
    df = spark.createDataFrame([(0.4, 0.2, 0.4), (0.1, 0.5, 0.4), (None, 0.5, 0.5)], "a double, d double, h double")
    probs = {"A": F.col("a"), "D": F.col("d"), "H": F.col("h")}
    plist = [F.col("a"), F.col("d"), F.col("h")]
    got = df.select(C.top_label(probs), C.confidence(plist), C.margin(plist)).collect()
    assert tuple(got[0]) == ("A", 0.4, 0.0)
    assert got[1][0] == "D" and abs(got[1][2] - 0.1) < 1e-12
    assert got[2][0] is None and got[2][2] is None


def test_parsing_all_fields_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times as long."""
    lines = spark.createDataFrame([("1",) * len(I.RAW_COLUMNS)], ", ".join(f"{c} string" for c in I.RAW_COLUMNS))
    I.typed_records(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
