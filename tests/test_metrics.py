import pytest
from pyspark.sql import functions as F

from matchform.operators import metrics as M


def _scored(spark, rows):
    return spark.createDataFrame(
        rows, "g string, true_FTR string, pred_FTR string, pred_proba_A double, "
              "pred_proba_D double, pred_proba_H double")


def test_macro_and_weighted_f1(spark):
    # Truth A, A, A, D, all predicted A: macro 0.428571, weighted 0.642857.
    rows = [("s", t, "A", 0.5, 0.3, 0.2) for t in ("A", "A", "A", "D")]
    f1 = M.f1_scores(_scored(spark, rows), ["g"]).first()
    assert f1.f1_macro == pytest.approx(0.428571, abs=1e-6)
    assert f1.weighted_f1 == pytest.approx(0.642857, abs=1e-6)


def test_report_zero_division_gives_zero(spark):
    rows = [("s", t, "A", 0.5, 0.3, 0.2) for t in ("A", "A", "A", "D")]
    rep = {r.label: r for r in M.classification_report(_scored(spark, rows), ["g"]).collect()}
    assert rep["D"].precision == 0.0 and rep["D"].recall == 0.0 and rep["D"].f1 == 0.0
    assert rep["macro avg"].support == 4 and rep["weighted avg"].support == 4


def test_curve_areas_with_the_worked_example(spark):
    # Scores 0.1, 0.4, 0.35, 0.8 for class H with labels 0, 0, 1, 1.
    rows = [("s", "A", "A", 0.5, 0.4, 0.1), ("s", "D", "A", 0.3, 0.3, 0.4),
            ("s", "H", "A", 0.4, 0.25, 0.35), ("s", "H", "H", 0.1, 0.1, 0.8)]
    areas = {r["class"]: r for r in M.curve_areas(_scored(spark, rows), ["g"]).collect()}
    assert areas["H"].roc_auc == pytest.approx(0.75)
    assert areas["H"].average_precision == pytest.approx(0.833333, abs=1e-6)


def test_macro_area_is_null_when_a_class_lacks_positives(spark):
    rows = [("s", "A", "A", 0.6, 0.2, 0.2), ("s", "H", "H", 0.2, 0.2, 0.6), ("s", "H", "A", 0.5, 0.2, 0.3)]
    macro = M.curve_areas(_scored(spark, rows), ["g"]).where(F.col("class") == "macro").first()
    assert macro.roc_auc is None and macro.average_precision is None


def test_areas_match_brute_force_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        p = [round(rnd.random(), 2) for _ in range(3)]
        rows.append(("s" if i % 3 else "t", rnd.choice("ADH"), rnd.choice("ADH"), *p))
    got = {(r.g, r["class"]): r for r in M.curve_areas(_scored(spark, rows), ["g"]).collect()}
    for g in ("s", "t"):
        for k, c in enumerate("ADH"):
            sc = [(r[3 + k], r[1] == c) for r in rows if r[0] == g]
            pos = [s for s, y in sc if y]
            neg = [s for s, y in sc if not y]
            auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
            ap = 0.0
            for s in sorted({s for s, _ in sc}, reverse=True):
                tp = sum(1 for x, y in sc if y and x >= s)
                fp = sum(1 for x, y in sc if not y and x >= s)
                ap += sum(1 for x, y in sc if y and x == s) / len(pos) * tp / (tp + fp)
            assert got[(g, c)].roc_auc == pytest.approx(auc, abs=1e-12)
            assert got[(g, c)].average_precision == pytest.approx(ap, abs=1e-12)


def test_confusion_keeps_zero_cells(spark):
    rows = [("s", "A", "A", 0.6, 0.2, 0.2)]
    cells = M.confusion_matrix(_scored(spark, rows), ["g"]).collect()
    assert len(cells) == 9 and sum(r.n for r in cells) == 1


def test_log_loss_clips(spark):
    rows = [("s", "A", "H", 0.0, 0.0, 1.0)]
    ll = M.log_loss(_scored(spark, rows), ["g"]).first().log_loss
    assert ll == pytest.approx(52 * 0.6931471805599453)
