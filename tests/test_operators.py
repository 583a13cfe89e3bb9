"""Operator properties on small frames built here, checked against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import columns, encoders, metrics, ranking, relational, splits
from tabflow.operators.relational import AggJoiner
from tabflow.operators.selection import anova_f
from tabflow.plans.baskets import fuzzy_match
from tabflow.sources import csv as csv_io
from tabflow.functions.hashing import row_hash


def test_hash_rank_with_many_buckets_matches_global_order(spark):
    df = spark.range(0, 3000).withColumn("g", (F.col("id") % 3).cast("int")) \
        .withColumn("_h", row_hash(7, "id"))
    ranked = ranking.add_hash_rank(df, "_h", "id", by=["g"], rows_per_bucket=50).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["_h"], r["id"], r["_rank"]))
    for rows in by_group.values():
        rows.sort()
        assert [r[2] for r in rows] == list(range(len(rows)))


def test_exclusive_sums_with_many_buckets_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vals = rng.normal(size=500)
    df = spark.createDataFrame([(float(v), int(i % 4)) for i, v in enumerate(vals)], "s double, c long")
    out = ranking.add_exclusive_sums(df, "s", ["c"], rows_per_bucket=40).collect()
    for r in out:
        assert r["_before_c"] == sum(int(i % 4) for i, v in enumerate(vals) if v < r["s"])


def test_stratified_holdout_is_exact_and_partition_independent(spark):
    df = spark.range(0, 997).withColumn("y", (F.col("id") % 7 == 0).cast("int"))
    a = splits.assign_holdout(df, "id", 0.2, 3, stratify="y")
    b = splits.assign_holdout(df.repartition(5).orderBy(F.rand(1)), "id", 0.2, 3, stratify="y")
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * 997)
    for cls in (0, 1):
        n_c = sum(r["y"] == cls for r in rows)
        t_c = sum(r["y"] == cls and r["split"] == "test" for r in rows)
        assert abs(t_c - 0.2 * n_c) < 1


def test_rows_at_ranks_match_a_full_sort(spark):
    df = spark.range(0, 700).select(
        "id", F.when(F.col("id") % 9 > 0, F.col("id") % 3).alias("g"), row_hash(1, "id").alias("_h"))
    rows = df.collect()
    ranks = {g: [0, 17, sum(r["g"] == g for r in rows) - 1] for g in (0, 1, 2, None)}
    found = ranking.rows_at_ranks(df, "_h", "id", ranks, by="g", rows_per_bucket=40)
    for g, places in ranks.items():
        ordered = sorted((r["_h"], r["id"]) for r in rows if r["g"] == g)
        assert found[g] == {p: ordered[p] for p in places}
    everyone = sorted((r["_h"], r["id"]) for r in rows)
    assert ranking.rows_at_ranks(df, "_h", "id", {None: [350]}, rows_per_bucket=40) == {None: {350: everyone[350]}}


def test_splits_shuffle_no_rows_and_keep_repeated_ids_together(spark):
    df = spark.range(0, 300).select((F.col("id") % 150).alias("id"), (F.col("id") % 2).alias("y"))
    df = df.union(spark.sql("SELECT CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)"))
    for parted in (splits.assign_holdout(df, "id", 0.3, 3), splits.assign_holdout(df, "id", 0.3, 3, stratify="y"),
                   splits.assign_folds(df, "id", 4, 3, stratify="y")):
        assert parted.count() == 301
        assert parted.distinct().count() == 151
        assert "hashpartitioning" not in parted._jdf.queryExecution().toString()
    empty = splits.assign_holdout(df.where("id < 0"), "id", 0.3)
    assert empty.count() == 0 and splits.assign_folds(df.where("id < 0"), "id", 3, stratify="y").count() == 0


def test_folds_balanced_within_class(spark):
    df = spark.range(0, 203).withColumn("y", (F.col("id") % 4 == 0).cast("int"))
    rows = splits.assign_folds(df, "id", 5, 1, stratify="y").collect()
    for cls in (0, 1):
        sizes = [sum(r["y"] == cls and r["fold"] == f for r in rows) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert len(rows) == 203


def test_shuffle_splits_exact_and_independent(spark):
    df = spark.range(0, 101)
    rows = splits.shuffle_splits(df, "id", 5, 0.2, 9).collect()
    tests = [{r["id"] for r in rows if r["split_no"] == s and r["side"] == "test"} for s in range(5)]
    assert all(len(t) == 21 for t in tests)
    assert len({frozenset(t) for t in tests}) == 5


def test_sample_rows_exact_and_stable(spark):
    df = spark.range(0, 500)
    a = {r["id"] for r in splits.sample_rows(df, "id", 37, 5).collect()}
    b = {r["id"] for r in splits.sample_rows(df.repartition(7), "id", 37, 5).collect()}
    assert a == b and len(a) == 37
    assert splits.sample_rows(df, "id", 900, 5).count() == 500


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_ties_matches_pair_count(spark):
    rng = np.random.default_rng(1)
    scores = [float(x) for x in rng.integers(0, 8, size=300)]
    labels = [int(x) for x in rng.integers(0, 2, size=300)]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y long")
    assert math.isclose(metrics.roc_auc_value(df, "s", "y"), _brute_auc(scores, labels), rel_tol=1e-12)
    one = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y long")
    assert metrics.roc_auc_value(one, "s", "y") is None


def test_median_even_count_and_tied_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)],
                               "x double, s string")
    assert encoders.exact_medians(df, ["x"]) == {"x": 2.5}
    assert encoders.modes(df, ["s"]) == {"s": "a"}
    numbers = spark.createDataFrame([(10, "10"), (9, "9"), (None, None)], "n int, t string")
    assert encoders.modes(numbers, ["n", "t"]) == {"n": "9", "t": "10"}
    empty = spark.createDataFrame([(None,)], "x double")
    assert encoders.exact_medians(empty, ["x"]) == {"x": None}


def test_scaler_constant_column_and_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    out = encoders.StandardScaler(["x"], "_z").fit(df).transform(df).collect()
    assert [r["x_z"] for r in out] == [0.0, 0.0, None]


def test_one_hot_unseen_and_null_are_all_zero(spark):
    fit = spark.createDataFrame([("S",), ("C",), ("Q",)], "e string")
    other = spark.createDataFrame([("X",), (None,), ("C",)], "e string")
    model = encoders.OneHotEncoder(["e"]).fit(fit)
    assert model.names() == ["e_C", "e_Q", "e_S"]
    rows = model.transform(other).collect()
    assert [(r["e_C"], r["e_Q"], r["e_S"]) for r in rows] == [(0, 0, 0), (0, 0, 0), (1, 0, 0)]


def test_ordinal_unseen_is_minus_one(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "c string")
    other = spark.createDataFrame([("a",), ("z",), (None,), ("b",)], "c string")
    rows = encoders.OrdinalEncoder(["c"]).fit(fit).transform(other).collect()
    assert [r["c_code"] for r in rows] == [0, -1, -1, 1]


def test_label_encoder_rejects_unseen(spark):
    model = encoders.LabelEncoder("a").fit(spark.createDataFrame([("x",), ("y",)], "a string"))
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("q",)], "a string")).collect()


def test_target_encoding_ignores_rows_outside_the_fit(spark):
    base = [(i, f"L{i % 3}", float(i % 5)) for i in range(60)]
    a = spark.createDataFrame(base, "id long, c string, y double")
    changed = [(i, c, y + 100.0 if i % 5 == 0 else y) for i, c, y in base]
    b = spark.createDataFrame(changed, "id long, c string, y double")
    fit_rows = F.col("id") % 5 != 0
    ea = encoders.TargetEncoder(["c"], "y").fit(a.filter(fit_rows)).transform(a).orderBy("id").collect()
    eb = encoders.TargetEncoder(["c"], "y").fit(b.filter(fit_rows)).transform(b).orderBy("id").collect()
    assert [r["c_te"] for r in ea] == [r["c_te"] for r in eb]


def test_out_of_fold_encoding_never_sees_own_target(spark):
    base = [(i, f"L{i % 4}", float(i % 7), i % 5) for i in range(100)]
    df = spark.createDataFrame(base, "id long, c string, y double, fold int")
    before = {r["id"]: r["e"] for r in encoders.target_encode_out_of_fold(df, "c", "y", "fold", "e").collect()}
    bumped = spark.createDataFrame([(i, c, y + 50.0 if i == 13 else y, f) for i, c, y, f in base],
                                   "id long, c string, y double, fold int")
    after = {r["id"]: r["e"] for r in encoders.target_encode_out_of_fold(bumped, "c", "y", "fold", "e").collect()}
    assert before[13] == after[13]
    assert any(before[i] != after[i] for i in before if i != 13)


def test_frozen_aggregates_do_not_follow_new_rows(spark, tmp_path):
    child = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 5.0)], "k long, v double")
    model = AggJoiner("k", [F.sum("v").alias("total")], state_path=str(tmp_path / "state")).fit(child)
    parents = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    rows = {r["k"]: r["total"] for r in model.transform(parents).collect()}
    assert rows == {1: 30.0, 2: 5.0, 3: None}


def test_select_features_refuses_id_and_label(spark):
    df = spark.createDataFrame([(1, 2.0, 0)], "id long, x double, y long")
    with pytest.raises(ValueError):
        columns.select_features(df, "id", ["x", "id"], "y")
    with pytest.raises(ValueError):
        columns.select_features(df, "id", ["nope"], "y")


def test_concat_refuses_clashing_names(spark):
    a = spark.createDataFrame([(1, 2.0)], "id long, x double")
    with pytest.raises(ValueError):
        columns.concat_by_id(a, a, "id")


def test_fuzzy_match_ignores_case_and_spacing(spark):
    names = spark.createDataFrame([(1, "home appliances"), (2, "computers"), (3, "toys and games")],
                                  "category_id long, category_name string")
    raw = spark.createDataFrame([("  HOME   Appliances ",), ("computrs",), ("toys & games",), ("xq",)],
                                "product_category string")
    out = {r["raw_category"]: (r["category_id"], r["score"])
           for r in fuzzy_match(raw, "product_category", names, "category_id", "category_name").collect()}
    assert out["  HOME   Appliances "] == (1, 1.0)
    assert out["computrs"][0] == 2
    assert out["toys & games"][0] == 3
    assert out["xq"] == (1, 0.0)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, spaces, line breaks, non-ASCII text and nulls.
    rows = [(1, 'a, "quoted" value', 1.5), (2, "  padded  ", None), (3, "line\nbreak", 2.25),
            (4, "ünïcödé ß", -0.1), (5, None, 0.0), (6, "", 1e-300)]
    schema = "id long, s string, x double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_column_profile_all_null_column(spark):
    from tabflow.operators.aggregates import column_profile

    df = spark.createDataFrame([(None, None), (None, None)], "x double, s string")
    rows = {r["column"]: r for r in column_profile(df).collect()}
    assert rows["x"]["n_missing"] == 2 and rows["x"]["mean"] is None
    assert rows["s"]["min_len"] is None


def test_join_lookup_same_rows_broadcast_or_shuffled(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a"), (4, "a")], "id long, k string")
    small = spark.createDataFrame([("a", 1.0), ("c", 3.0)], "k string, v double")
    def rows(df):
        return sorted((r["id"], r["k"], r["v"]) for r in df.collect())

    broadcast = rows(relational.join_lookup(big, small, "k", "left"))
    shuffled = rows(relational.join_lookup(big, small, "k", "left", max_broadcast_rows=0))
    assert broadcast == shuffled
    assert len(shuffled) == 5
    plan = relational.join_lookup(big, small, "k", "left", max_broadcast_rows=0)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "broadcast" not in plan.lower()


def test_fuzzy_match_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    alphabet = "aab cde"
    name_rows = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(2, 12)))) for i in range(1, 41)]
    name_rows += [(41, name_rows[0][1]), (42, "zzzz")]
    raw_rows = [("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))),) for _ in range(60)]
    raw_rows += [("qqqq",), (None,), ("  AAB  cd ",), (name_rows[0][1],)]
    names = spark.createDataFrame(name_rows, "category_id long, category_name string")
    raw = spark.createDataFrame(raw_rows, "product_category string")

    def grams(t):
        t = " ".join(t.lower().split())
        if not t:
            return set()
        return {t} if len(t) < 3 else {t[i:i + 3] for i in range(len(t) - 2)}

    expected = {}
    for (text,) in raw_rows:
        if text is None:
            continue
        g = grams(text)
        best = (0.0, -min(i for i, _ in name_rows))
        for i, name in name_rows:
            h = grams(name)
            inter = len(g & h)
            if inter:
                best = max(best, (inter / len(g | h), -i))
        expected[text] = (-best[1], best[0])
    got = {r["raw_category"]: (r["category_id"], r["score"])
           for r in fuzzy_match(raw, "product_category", names, "category_id", "category_name").collect()}
    assert set(got) == set(expected)
    for text, (cid, score) in expected.items():
        assert got[text][0] == cid and math.isclose(got[text][1], score, abs_tol=1e-12), text


def test_char_grams_match_python_slicing(spark):
    from tabflow.functions.text import char_grams

    texts = ["", None, "ab", "abc", "a\nbc\nd", "héllo wörld", "x\U0001F600yz", "aaaa"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r["i"]: r["g"] for r in df.select("i", char_grams("t", 3).alias("g")).collect()}
    for i, t in enumerate(texts):
        if not t:
            want = []
        elif len(t) < 3:
            want = [t]
        else:
            want = [t[j:j + 3] for j in range(len(t) - 2)]
        assert got[i] == want, t


def test_table_vectorizer_routes_columns_and_keeps_rows(spark):
    from tabflow.operators.vectorize import TableVectorizer

    # Made-up rows: a number with a null, a two-level text with a null, and a text
    # with more levels than the one-hot bound.
    rows = [(i, float(i) if i != 3 else None, "a" if i % 2 else ("b" if i != 4 else None), f"level {i}")
            for i in range(1, 9)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "id long, x double, small string, wide string")
    tv = TableVectorizer("id", max_onehot=3, n_components=4).fit(df)
    assert tv.onehot == {"small": ["a", "b"]} and tv.minhash == ["wide"]
    out = tv.transform(df)
    assert out.count() == len(rows)
    assert out.columns == ["id", "x", "small_a", "small_b", "wide_mh0", "wide_mh1", "wide_mh2", "wide_mh3"]
    got = {r["id"]: r for r in out.collect()}
    assert got[3]["x"] == 4.5                      # median of 1, 2, 4..8 and the repeated 1
    assert (got[4]["small_a"], got[4]["small_b"]) == (0, 0)
    assert all(0.0 <= got[5][f"wide_mh{j}"] < 1.0 for j in range(4))


def test_levels_beyond_the_driver_limit_get_the_same_codes(spark):
    fit = spark.range(0, 900).select(F.sha1(F.col("id").cast("string")).alias("many"), (F.col("id") % 4).alias("few"))
    new = fit.union(spark.createDataFrame([("unseen", 9), (None, None)], "many string, few long"))
    tables = encoders.OrdinalEncoder(["many", "few"], max_indexed=100).fit(fit)
    assert list(tables.tables) == ["many"] and tables.n_levels == {"many": 900, "few": 4}
    indexed = encoders.OrdinalEncoder(["many", "few"]).fit(fit)
    assert not indexed.tables
    columns = ["many", "few", "many_code", "few_code"]
    order = lambda r: (r["many"] or "", r["few"] or -1)
    got, want = (sorted(m.transform(new).select(columns).collect(), key=order) for m in (tables, indexed))
    assert got == want
    assert sorted(r["many_code"] for r in got) == [-1, -1, *range(900)]


def test_one_hot_vectors_have_a_place_for_every_level(spark):
    levels = 120_000
    fit = spark.range(0, levels).select(F.format_string("%06d", "id").alias("c"))
    model = encoders.OneHotVectorEncoder(["c"], ["v"]).fit(fit)
    assert list(model.codes.tables) == ["c"]  # these levels never reach the driver
    new = spark.createDataFrame([("000007",), ("119999",), ("unseen",), (None,)], "c string")
    places = {r["c"]: (r["v"].size, list(r["v"].indices)) for r in model.transform(new).collect()}
    assert places == {"000007": (levels, [7]), "119999": (levels, [119999]), "unseen": (levels, []), None: (levels, [])}


def test_anova_f_with_large_means_and_missing_values(spark):
    values = np.random.default_rng(4).normal(size=(60, 2)) + [1e9, 0]
    rows = [(i % 3, float(a) + i % 3, float(b) if i % 7 else None) for i, (a, b) in enumerate(values)]
    found = anova_f(spark.createDataFrame(rows, "y int, a double, b double"), ["a", "b"], "y")
    for column, name in ((1, "a"), (2, "b")):
        groups = [np.array([r[column] for r in rows if r[0] == k and r[column] is not None]) for k in range(3)]
        everyone = np.concatenate(groups)
        between = sum(len(g) * (g.mean() - everyone.mean()) ** 2 for g in groups) / 2
        within = sum(((g - g.mean()) ** 2).sum() for g in groups) / (len(everyone) - 3)
        assert found[name] == pytest.approx(between / within, rel=1e-6)
    constant = spark.createDataFrame([(0, 1.0), (1, 1.0), (1, 1.0)], "y int, a double")
    assert anova_f(constant, ["a"], "y") == {"a": None}
