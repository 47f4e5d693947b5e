"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside.cli import find_jobs
from quayside.operators.column_roles import RoleModel
from quayside.operators.graphs import walk_chains
from quayside.operators.grouping import MAX_GROUP_ROWS_SETTING, Grouping
from quayside.operators.joins import join_skewed
from quayside.operators.lookups import lookup
from quayside.operators.ordered import OrderedGroups
from quayside.operators.ranking import get_latest_records
from quayside.operators.scoring import debiased_scores
from quayside.plans.feedback import check_repeated_films
from quayside.plans.films import read_submissions
from quayside.plans.links import join_homeworlds, residents_reconcile
from quayside.plans.people_and_planets import (
    PEOPLE_RULES,
    PLANET_RULES,
    get_latest_versions,
)
from quayside.sources.inputs import read_input, read_raw_tables
from quayside.sources.responses import get_endpoint_pages, records_of
from quayside.storage import scratch
from quayside.storage.scratch import get_checkpoint_folder
from quayside.streaming.submissions import SubmissionStream
from tests.builders import get_physical_plan, make_submission_tables
from tests.comparison import assert_rows


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan \w+ \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def get_largest_partition_fraction(df) -> float:
    sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


def count_join_output_rows(node) -> int:
    """Return the total join output rows of a plan executed with AQE disabled."""
    children = node.children()
    node_rows = (
        node.longMetric("numOutputRows").value() if "Join" in node.nodeName() else 0
    )
    return node_rows + sum(
        count_join_output_rows(children.apply(i)) for i in range(children.size())
    )


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by a plan executed with AQE disabled."""
    children = node.children()
    node_rows = (
        node.longMetric("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return skewed data (a third of rows share one key) and lower Spark's thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            MAX_GROUP_ROWS_SETTING: 1000,
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    padding = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(0, 30_000, numPartitions=8).withColumns(
        {"key": key, "padding": padding}
    )


def test_skew_join_splits_hot_key_after_grouping_by_join_key(spark, hot_rows):
    versions_df = (
        spark.range(2000).select(F.col("id") % 1000, "id").toDF("key", "version")
    )
    latest_df = get_latest_records(versions_df, ["key"], ["version"])
    assert (
        get_largest_partition_fraction(hot_rows.join(latest_df, "key", "left")) > 0.33
    )
    assert (
        get_largest_partition_fraction(join_skewed(hot_rows, latest_df, "key")) < 0.15
    )


def test_salting_splits_hot_key_without_aqe_skew_join(spark, hot_rows, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    lookup_df = spark.range(1000).toDF("key").withColumn("name", F.col("key") * 2)
    unsalted_df, salted_df = (
        lookup(
            hot_rows.select("key"), lookup_df, "key", "key", {"name": "name"}, salt=salt
        )
        for salt in (False, True)
    )
    assert (
        get_largest_partition_fraction(unsalted_df) > 0.33
        and get_largest_partition_fraction(salted_df) < 0.2
    )
    assert_rows(salted_df, unsalted_df.collect())


def test_skewed_window_partition_is_split(hot_rows):
    running_sums = OrderedGroups.of(hot_rows, ["key"], ["id"]).with_sum_before(
        "before", F.lit(1)
    )
    assert get_largest_partition_fraction(running_sums.table()) < 0.2
    totals_df = Grouping.of(hot_rows, ["key"]).with_aggregates(
        hot_rows, size=F.count("*")
    )
    assert get_largest_partition_fraction(totals_df) < 0.2


def test_tokens_are_joined_once_per_column_and_weighted_by_cell_count(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    training_df = spark.createDataFrame(
        [("1984", "year"), ("7", "mark")], "cell string, role string"
    )
    cells_df = spark.range(3000).selectExpr(
        "id % 3 AS list", "IF(id < 3, '1984', '7') AS cell"
    )
    roles_df = RoleModel.fit(training_df, ["year", "mark"]).predict(cells_df, ["list"])
    assert sorted(roles_df.collect()) == [(n, 1000, "mark") for n in range(3)]
    assert (
        count_join_output_rows(roles_df._jdf.queryExecution().executedPlan()) == 3 * 4
    )


def test_group_sizes_are_estimated_in_one_scan(spark, hot_rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        Grouping.of(
            hot_rows.mapInArrow(count_rows, hot_rows.schema), ["key"]
        ).large.count()
        == 1
    )
    assert rows_read.value == hot_rows.count()


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        get_latest_versions(read_input(spark, data_dir, "raw_people"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_cleaning_uses_no_shuffle_or_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        PEOPLE_RULES.apply(read_input(spark, data_dir, "raw_people"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_homeworlds_join_prunes_unused_columns(spark, data_dir):
    people_df, planets_df = read_raw_tables(spark, data_dir).values()
    plan = get_physical_plan(
        join_homeworlds(PEOPLE_RULES.apply(people_df), PLANET_RULES.apply(planets_df))
    )
    assert get_scanned_columns(plan) == [{"name", "mass", "homeworld"}, {"name", "url"}]


def test_residents_are_not_broadcast_even_for_small_files(spark, make_data):
    urls = [f"people/{n}" for n in range(1000)]
    input_dir = make_data(
        raw_people=[{"url": url, "edited": "1", "homeworld": "w"} for url in urls[1:]],
        raw_planets=[{"url": "w", "edited": "1", "residents": urls[:-1]}],
    )
    mismatches_df = residents_reconcile(spark, input_dir)
    expected = [
        ("w", urls[0], "unknown_person", None),
        ("w", urls[-1], "not_listed", "w"),
    ]
    assert sorted(mismatches_df.collect()) == expected
    assert "Broadcast" not in get_physical_plan(mismatches_df)


def test_reconciliation_deduplicates_people_and_planets_only_once(spark, odd_dir):
    with patch.object(scratch, "_store", wraps=scratch._store) as store_spy:
        mismatches_df = residents_reconcile(spark, odd_dir)
    step_dfs = [*(call.args[0] for call in store_spy.call_args_list), mismatches_df]
    scans = [
        columns
        for df in step_dfs
        for columns in get_scanned_columns(get_physical_plan(df))
    ]
    assert [columns for columns in scans if "edited" in columns] == [
        {"url", "edited", "homeworld"},
        {"url", "edited", "residents"},
    ]


def test_duplicate_films_are_partially_aggregated_and_shuffled_once(
    spark, make_data, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    unique_films = [(f"film {n}", "x", f"{n % 50 / 10}") for n in range(1000)]
    duplicate_films = [("hot", "x", f"{n % 50 / 10}") for n in range(500)]
    duplicates_df = check_repeated_films(
        spark,
        make_data(**make_submission_tables({"rows": unique_films + duplicate_films})),
    )
    assert duplicates_df.collect() == [(1, "hot", "x", 500, 1000, 50)]
    assert (
        count_shuffled_rows(duplicates_df._jdf.queryExecution().executedPlan())
        == len(unique_films) + 1
    )


def test_bodies_are_parsed_once_and_endpoint_filter_is_pushed_down(spark, data_dir):
    pages_df = get_endpoint_pages(
        read_input(spark, data_dir, "api_responses"), "people", "name string"
    )
    plan = get_physical_plan(records_of(pages_df.where("good")))
    assert plan.count("from_json(StructField(values") == 1
    assert "EqualTo(endpoint,people)" in plan
    assert plan.count("Exchange") == 1


def test_validation_scans_rows_once_and_pushes_down_submission_id_range(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    submissions = read_submissions(spark, data_dir)
    batch_df = submissions.notices.where(F.col("submission_id").isin(5, 9))
    stream = SubmissionStream(submissions.notices, lambda: submissions.rows)
    plan = get_physical_plan(stream.lists_of(batch_df).verdicts())
    assert get_scanned_columns(plan)[1:] == [
        {"submission_id", "name", "lead_actor", "rating"}
    ]
    assert (
        "GreaterThanOrEqual(submission_id,5), LessThanOrEqual(submission_id,9)" in plan
    )


def test_type_check_scans_only_submission_metadata(spark, data_dir):
    plan = get_physical_plan(find_jobs()["check_types"](spark, data_dir))
    assert get_scanned_columns(plan) == [{"submission_id", "frame_columns"}]


def test_debiasing_retains_one_offsets_checkpoint_and_uses_no_window(spark):
    ratings_df = spark.range(30).selectExpr(
        "id % 7 AS film", "id % 3 AS list", "id % 10 AS rating"
    )
    checkpoint_counts = []
    for n_iterations in (2, 5):
        count_before = len(get_checkpoint_folder(spark).names())
        scores_df = debiased_scores(
            ratings_df, ["film"], "list", "rating", n_iterations
        )
        checkpoint_counts.append(
            len(get_checkpoint_folder(spark).names()) - count_before
        )
    assert checkpoint_counts == [4, 4]
    assert (
        "Window" not in get_physical_plan(scores_df)
        and len(get_scanned_columns(get_physical_plan(scores_df))) == 3
    )


def test_eight_times_longer_chain_adds_one_iteration_of_four_joins(spark):
    checkpoint_counts = []
    for length in (6, 48):
        edges_df = spark.range(length).selectExpr("id AS node", "id + 1 AS target")
        count_before = len(get_checkpoint_folder(spark).names())
        assert walk_chains(spark.range(1).toDF("start"), edges_df).count() == length + 1
        checkpoint_counts.append(
            len(get_checkpoint_folder(spark).names()) - count_before
        )
    assert checkpoint_counts == [4, 8]
