from datetime import date
from types import SimpleNamespace

import pytest

from strayscan import ModelNotFoundError, load_model
from strayscan.jobs.corrections import ScoredPointTable
from strayscan.jobs.weekly_thresholds import WeeklyThresholds
from strayscan.plans import monitoring
from strayscan.plans.delivered import outlier_report
from strayscan.plans.inputs import load_current_model, typed_points
from strayscan.sources import files, models, scratch
from strayscan.sources.tables import read_table
from tests.support import tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows


def _raise_interrupted(*_):
    raise InterruptedError


def test_load_model_requires_bounds_and_centers(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="holds no model_bounds"):
        load_model(spark, str(tmp_path), "any")
    rows_by_table = {
        "model_bounds": [("a", 0.0, 1.0, 0.0, 1.0)],
        "model_centers": [("b", 0, 0.5, 0.5)],
    }
    model_dir = tables.write_tables(tmp_path, rows_by_table)
    for name, missing_part in [("a", "centers"), ("b", "bounds"), ("A", "bounds")]:
        with pytest.raises(ModelNotFoundError, match=f"'{name}' has no {missing_part}"):
            load_model(spark, model_dir, name)


def test_partially_overwritten_model_is_rejected(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write_table = models.write_table

    def fail_on_centers_write(df, path):
        if "centers" in path:
            raise InterruptedError
        original_write_table(df, path)

    models.save_model(
        spark, load_model(spark, awkward_dir, "coarse"), str(tmp_path), "mine"
    )
    monkeypatch.setattr(models, "write_table", fail_on_centers_write)
    with pytest.raises(InterruptedError):
        models.save_model(
            spark, load_current_model(spark, awkward_dir), str(tmp_path), "mine"
        )
    with pytest.raises(ModelNotFoundError, match="not been written completely"):
        load_model(spark, str(tmp_path), "mine")


def test_oversized_model_is_rejected_instead_of_truncated(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(models, "MAX_MODEL_ROWS", 10)
    assert len(load_model(spark, awkward_dir, "coarse").centers) == 5
    with pytest.raises(ValueError, match="over 10 centers"):
        load_model(spark, awkward_dir, "current")


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert scratch.create_scratch_dir(spark).startswith(
        scratch.get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_report_contains_title_and_returned_lines(spark, awkward_dir, tmp_path):
    result = outlier_report(spark, awkward_dir, str(tmp_path))
    parts = sorted((tmp_path / "outliers").glob("part-*"))
    title, *lines = "".join(part.read_text() for part in parts).splitlines()
    assert title == "Detected Outliers:"
    assert sorted((line,) for line in lines) == collect_sorted_rows(
        result, "report_line"
    )


def test_weekly_merge_is_idempotent_and_incremental(spark, awkward_dir, tmp_path):
    points = typed_points(spark, awkward_dir)
    model = load_current_model(spark, awkward_dir)
    before_cutoff = "date(arrived_at) < '2024-03-11'"
    WeeklyThresholds(spark, str(tmp_path), model).catch_up(points.filter(before_cutoff))
    restarted = WeeklyThresholds(spark, str(tmp_path), model)
    assert restarted.last_week() == date(2024, 3, 4)
    for batch in (
        points.filter(before_cutoff),
        points.filter(f"NOT {before_cutoff}"),
        points,
    ):
        restarted.catch_up(batch)
    assert_matches_sql(
        restarted.read(), awkward_dir, monitoring.INCREMENTAL_THRESHOLDS_SQL
    )


@pytest.mark.parametrize(
    "offers",
    [["< 13", "> 0", "< 20"], ["< 13", "= 13", "= 13", "> 13"]],
    ids=["grown", "in_pieces"],
)
def test_merging_partial_week_loses_no_rows(spark, awkward_dir, tmp_path, offers):
    points = typed_points(spark, awkward_dir)
    model = load_current_model(spark, awkward_dir)
    for day_filter in offers:
        thresholds = WeeklyThresholds(spark, str(tmp_path), model)
        thresholds.catch_up(points.filter(f"day(arrived_at) {day_filter}"))
    assert_matches_sql(
        thresholds.read(), awkward_dir, monitoring.INCREMENTAL_THRESHOLDS_SQL
    )


def test_cleanup_deletes_only_released_scratch_tables(spark, awkward_dir):
    def all_exist(table_files):
        return all(files.exists(spark, path) for path in table_files)

    source_df = read_table(spark, awkward_dir, "model_bounds")
    with scratch.ScratchTables() as scratch_tables:
        first_df = scratch_tables.replace(source_df, source_df)
        first_files = first_df.inputFiles()
        second_files = scratch_tables.replace(first_df, first_df).inputFiles()
        assert not all_exist(first_files) and all_exist(second_files)
    assert not all_exist(second_files) and all_exist(source_df.inputFiles())


def test_upsert_joins_stored_table_once(spark, awkward_dir, tmp_path, written_plans):
    table = ScoredPointTable(
        spark, str(tmp_path), load_current_model(spark, awkward_dir)
    )
    table.load(read_table(spark, awkward_dir, "typed_points"))
    table.apply(read_table(spark, awkward_dir, "point_fixes"))
    assert "".join(written_plans).count("LeftAnti") == 1
    assert "hashpartitioning(point_id" not in written_plans[-1]


def test_upsert_handles_duplicate_and_out_of_order_fixes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    fixes = read_table(spark, awkward_dir, "point_fixes")
    table = ScoredPointTable(
        spark, str(tmp_path), load_current_model(spark, awkward_dir)
    )
    table.load(read_table(spark, awkward_dir, "typed_points"))
    initial_rows = collect_sorted_rows(table.read(), "*")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", _raise_interrupted)
        table.apply(fixes)
    assert collect_sorted_rows(table.read(), "*") == initial_rows

    for batch_filter in ("day(fixed_at) = 9", "day(fixed_at) < 9", "fix_id % 2 = 0"):
        table.apply(fixes.filter(batch_filter))
    assert_matches_sql(table.read(), awkward_dir, monitoring.UPSERT_SCORED_POINTS_SQL)
