"""Tests for approximate jobs, validated against brute-force results and held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.column_roles import RoleModel
from quayside.operators.sketches import distinct_sketches, estimate_distinct
from quayside.plans.cleaning import clean_people, clean_planets
from quayside.plans.feedback import map_renamed_columns
from quayside.plans.films import FILM_CONTRACT, get_published_rows, read_submissions
from quayside.plans.profiles import (
    approx_distinct_profile,
    approx_hot_keys,
    approx_number_quantiles,
    impute_mass,
)
from quayside.plans.ratings import review_sample
from quayside.sources.inputs import read_input
from quayside.storage.tables import TableStore
from tests.builders import make_submission_tables
from tests.comparison import assert_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_dir(generated_data) -> str:
    return f"{generated_data}/sf0.1"


def present(df, column_name: str) -> list:
    return [value for (value,) in df.select(column_name).dropna().collect()]


def test_distinct_counts_are_within_five_percent(spark, tables, root):
    submissions = read_submissions(spark, tables)
    values = defaultdict(list)
    for row in submissions.rows.join(submissions.notices, "submission_id").collect():
        for period in (f"{row.submitted_at:%Y-%m}", "all"):
            for name in ("name", "lead_actor"):
                values[period, name] += [] if row[name] is None else [row[name]]
    result = approx_distinct_profile(spark, tables, root=root).collect()
    assert sorted((row.period, row.column_name) for row in result) == sorted(values)
    for period, name, n_values, estimate in result:
        assert n_values == len(values[period, name])
        assert estimate == pytest.approx(
            len(set(values[period, name])), rel=0.05, abs=2
        )

    sketches_df = TableStore(spark, root).read("monthly_sketches")
    merged_estimates_df = estimate_distinct(
        sketches_df.where(F.col("period").isin("2025-03", "2025-04"))
    )
    for name, _, estimate in merged_estimates_df.collect():
        exact = len({*values["2025-03", name], *values["2025-04", name]})
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_saturated_sketch_ignores_row_order_and_duplicates(spark):
    def estimate_distinct_ids(ids_df) -> int:
        values_df = ids_df.select(
            F.lit("id").alias("column_name"), F.col("id").alias("value")
        )
        return (
            estimate_distinct(distinct_sketches(values_df, [])).first().approx_distinct
        )

    baseline = estimate_distinct_ids(spark.range(300_000))
    assert baseline == pytest.approx(300_000, rel=0.05)
    assert (
        estimate_distinct_ids(
            spark.range(300_000).union(spark.range(100_000)).repartition(7)
        )
        == baseline
    )


def test_percentiles_are_within_rank_error_bounds(spark, tables):
    people_df = clean_people(spark, tables)
    values_by_column = {
        name: present(people_df, name) for name in ("height", "mass", "birth_year")
    }
    values_by_column["rotation_period"] = present(
        clean_planets(spark, tables), "rotation_period"
    )
    result = approx_number_quantiles(spark, tables).collect()
    assert len(result) == 7 * sum(map(bool, values_by_column.values()))
    for name, pct, n, estimate in result:
        values = values_by_column[name]
        assert n == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (pct / 100 + 0.001) * n + 1
        assert sum(value <= estimate for value in values) >= (pct / 100 - 0.001) * n - 1


def test_hot_keys_include_all_frequent_and_no_rare_values(spark, tables):
    sources = {"homeworld": "raw_people"} | dict.fromkeys(
        ["name", "lead_actor"], "submission_rows"
    )
    result = approx_hot_keys(spark, tables).collect()
    for name, table in sources.items():
        counts = Counter(present(read_input(spark, tables, table), name))
        n = counts.total()
        hot_keys = {row.hot_value: row for row in result if row.column_name == name}
        assert {
            value for value, count in counts.items() if count >= n / 100
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert row.n_values == n and counts[value] >= n / 200
            assert row.approx_count == pytest.approx(counts[value], abs=n / 200)


def test_sample_is_uniform_with_up_to_twenty_rows_per_submission(spark, tables):
    rows_by_submission = defaultdict(list)
    samples = defaultdict(set)
    for row in (
        get_published_rows(read_submissions(spark, tables)).orderBy("row_no").collect()
    ):
        rows_by_submission[row.submission_id].append(row)
    for row in review_sample(spark, tables).collect():
        samples[row.submission_id].add(row)
    assert samples.keys() == rows_by_submission.keys()
    positions = []
    for submission_id, rows in rows_by_submission.items():
        assert len(samples[submission_id]) == min(20, len(rows)) and samples[
            submission_id
        ] <= set(rows)
        if len(rows) > 20:
            positions += [
                (rows.index(row) + 0.5) / len(rows) for row in samples[submission_id]
            ]
    assert abs(sum(position - 0.5 for position in positions)) <= 1.5 * math.sqrt(
        len(positions)
    )


def test_sample_does_not_depend_on_row_order(spark, make_data):
    data = make_submission_tables(
        {"filename": "a", "rows": [(str(n), "a", "5") for n in range(100)]}
    )
    reversed_data = data | {"submission_rows": data["submission_rows"][::-1]}
    first_df, second_df = (
        review_sample(spark, make_data(**inputs)) for inputs in (data, reversed_data)
    )
    assert_rows(first_df, second_df.collect())


def test_imputed_mass_beats_median_baseline_on_held_out_data(spark, large_dir):
    held_out = impute_mass(spark, large_dir).dropna().collect()
    median_mass = statistics.median(row.mass for row in held_out)
    model_error = statistics.median(
        abs(math.log(row.predicted_mass / row.mass)) for row in held_out
    )
    baseline_error = statistics.median(
        abs(math.log(median_mass / row.mass)) for row in held_out
    )
    assert len(held_out) > 1000 and model_error < 0.25 * baseline_error


def test_predicted_mass_is_finite_for_all_non_training_rows(spark, odd_dir, make_data):
    rows = impute_mass(spark, odd_dir).collect()
    assert rows and all(0 < row.predicted_mass < math.inf for row in rows)
    held_out_person = {"url": "a", "edited": "2025-07", "mass": "5", "height": "9"}
    held_out_only_dir = make_data(raw_people=[held_out_person])
    assert_rows(impute_mass(spark, held_out_only_dir), [("a", 5.0, None)])


def test_mass_model_ignores_outliers_and_held_out_labels(spark, make_data):
    def make_person(
        url: str, height: int | None, mass: float, species: str, edited: str = "2025-01"
    ):
        measurements = {"height": height and str(height), "mass": str(mass)}
        return {"url": url, "edited": edited, "species": [species], **measurements}

    rng = random.Random(6)
    training_rows = [
        make_person(
            f"{species}{n}", n, factor * n**2 * rng.choice([1] * 19 + [1000]), species
        )
        for species, factor in (("light", 0.001), ("heavy", 0.01))
        for n in range(100, 200)
    ]
    predictions = []
    for held_out_mass in (1, 999):
        test_rows = [
            make_person("tall", 190, held_out_mass, "heavy", "2025-07"),
            make_person("?", None, 0, "light"),
        ]
        result_df = impute_mass(spark, make_data(raw_people=training_rows + test_rows))
        predictions.append(dict(result_df.select("url", "predicted_mass").collect()))
    assert (
        predictions[0]
        == predictions[1]
        == pytest.approx({"tall": 361, "?": 22.5}, rel=0.1)
    )


def test_column_roles_are_predicted_accurately_for_held_out_submissions(
    spark, large_dir
):
    required_columns = set(FILM_CONTRACT.names)
    submissions_df = read_input(spark, large_dir, "submissions")
    declared_columns = dict(
        submissions_df.select("submission_id", "frame_columns.column_name").collect()
    )
    matches = defaultdict(list)
    predictions_df = map_renamed_columns(spark, large_dir).where("n_cells >= 10")
    for submission_id, name, _, role in predictions_df.collect():
        missing_columns = required_columns - set(declared_columns[submission_id])
        if name in required_columns:
            matches[name].append(role == name)
        elif len(declared_columns[submission_id]) == 3 and len(missing_columns) == 1:
            matches["renamed"].append({role} == missing_columns)
        elif name in ("notes", "year", "seen"):
            matches["extra"].append(role == "other")
    for category in (*required_columns, "renamed", "extra"):
        assert statistics.fmean(matches[category]) > 0.95, category


def test_non_null_cells_are_counted_per_column_for_held_out_submissions(spark, tables):
    submissions = read_submissions(spark, tables)
    held_out_df = submissions.notices.where("submitted_at >= '2025-04-01'")
    expected = Counter()
    for row in submissions.rows.join(held_out_df, "submission_id").collect():
        declared_columns = {
            entry.column_name for entry in row.frame_columns if entry
        } - {None}
        cells = [(name, row[name]) for name in FILM_CONTRACT.names]
        cells += [
            cell for cell in row.other_cells or [] if cell[0] not in FILM_CONTRACT.names
        ]
        non_null_columns = [
            name
            for name, cell in cells
            if name in declared_columns and cell is not None
        ]
        expected.update((row.submission_id, name) for name in non_null_columns)
    result_df = map_renamed_columns(spark, tables).dropna().drop("predicted_role")
    assert_rows(result_df, [(*column_key, n) for column_key, n in expected.items()])


def test_role_model_generalizes_to_unseen_values(spark):
    training_rows = [
        ("Ada Byron", "person"),
        ("Alan Kay", "person"),
        ("1984", "year"),
        ("7", "mark"),
    ]
    model = RoleModel.fit(
        spark.createDataFrame(training_rows, "cell string, role string"),
        ["other", "person", "year", "mark"],
    )
    cells = [
        (1, "Grace Hopper"),
        (1, None),
        (2, "2001"),
        (3, "4"),
        (4, "nothing like it at all"),
    ]
    result_df = model.predict(
        spark.createDataFrame(cells, "id int, cell string"), ["id"]
    )
    assert_rows(
        result_df, [(1, 1, "person"), (2, 1, "year"), (3, 1, "mark"), (4, 1, "other")]
    )
