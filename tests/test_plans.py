import os

from stationwatch.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.within_range(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(record_time), GreaterThanOrEqual(record_time" in plan


def test_count_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.outliers_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<record_time:timestamp,is_outlier:boolean>" in plan


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start : i + 1])
    return groups


def _unpartitioned_windows(plan: str) -> list[tuple[str, str]]:
    """(window line, the lines below it) for each window without partition
    keys: it prints its expressions and then its ordering, with no list of
    partition keys between them."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        groups = _bracket_groups(line[line.index("Window ") + len("Window "):])
        if len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1]):
            found.append((line, " ".join(lines[i + 1 : i + 5])))
    return found


def test_no_unpartitioned_window_over_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.order_by_time, jobs.station_history, jobs.weighted_baseline, jobs.drift_report, jobs.upsert_readings):
        for _line, below in _unpartitioned_windows(plan_text(job(spark, folder))):
            # Only the one-row-per-slice offset table may be ordered in one task.
            assert "keys=[_slice" in below
