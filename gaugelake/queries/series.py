"""Time series queries over the store."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.queries.terms import COMMON_CTES_SQL
from gaugelake.series import (
    continuity,
    correlation,
    outliers,
    resample,
    segments,
    thinning,
)
from gaugelake.series.counters import compute_daily_consumption
from gaugelake.series.points import extract_points
from gaugelake.sources.snapshot import Snapshot

MAIN_METER = "9000<|>受電電力<|>kW"
COUNTER_SUFFIX = "<|>kWh"


def _read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract_points(Snapshot(spark, sf_dir).stored())


def resample_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample every item to one row per hour."""
    return resample.resample_hourly(_read_points(spark, sf_dir))


RESAMPLE_HOURLY_SQL = f"""{COMMON_CTES_SQL}
SELECT item, date_trunc('hour', reading_time) AS hour_start, count(*) AS n_points,
       arg_min(reading_number, reading_time) AS open_value, arg_max(reading_number, reading_time) AS close_value,
       min(reading_number) AS min_value, max(reading_number) AS max_value, avg(reading_number) AS mean_value
FROM points GROUP BY 1, 2
"""


def rolling_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling statistics for each series over a trailing five-minute window."""
    return resample.compute_rolling_stats(_read_points(spark, sf_dir))


ROLLING_STATS_SQL = f"""{COMMON_CTES_SQL}
SELECT item, reading_time, count(*) OVER recent AS n_points, avg(reading_number) OVER recent AS mean_value,
       min(reading_number) OVER recent AS min_value, max(reading_number) OVER recent AS max_value
FROM points WINDOW recent AS (PARTITION BY item ORDER BY reading_time RANGE INTERVAL 299 SECONDS PRECEDING)
"""


def interpolate_minute_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linearly interpolate all items onto a one-minute grid, skipping gaps longer than ten minutes."""
    return resample.interpolate_grid(_read_points(spark, sf_dir))


MINUTE_GRID_SQL = f"""{COMMON_CTES_SQL},
spans AS (
    SELECT item, reading_time AS t0, reading_number AS v0,
           lead(reading_time) OVER w AS t1, lead(reading_number) OVER w AS v1
    FROM points WINDOW w AS (PARTITION BY item ORDER BY reading_time) QUALIFY epoch(t1 - t0) <= 600
)
SELECT item, reading_time AS grid_time, reading_number AS grid_value, false AS is_interpolated
FROM points WHERE second(reading_time) = 0
UNION ALL
SELECT item, t, v0 + (v1 - v0) * epoch(t - t0) / epoch(t1 - t0), true
FROM (SELECT *, unnest(range(date_trunc('minute', t0), t1, INTERVAL 1 MINUTE)) AS t FROM spans) WHERE t > t0
"""


def align_to_main_meter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each point to the main meter's latest value, with a one-minute tolerance."""
    return resample.align_to_meter(_read_points(spark, sf_dir), MAIN_METER)


METER_ALIGNMENT_SQL = f"""{COMMON_CTES_SQL}
SELECT p.item, p.reading_time, p.reading_number,
       CASE WHEN epoch(p.reading_time - m.reading_time) <= 60 THEN m.reading_time END AS meter_time,
       CASE WHEN meter_time IS NOT NULL THEN m.reading_number END AS meter_value
FROM (SELECT * FROM points WHERE item <> '{MAIN_METER}') p
ASOF LEFT JOIN (SELECT * FROM points WHERE item = '{MAIN_METER}') m ON p.reading_time >= m.reading_time
"""


def sampling_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each item's most common sampling interval and the gaps in its series."""
    return continuity.find_sampling_gaps(Snapshot(spark, sf_dir).stored())


SAMPLING_GAPS_SQL = """
WITH steps AS (
    SELECT item, lag(reading_time) OVER (PARTITION BY item ORDER BY reading_time) AS gap_start, reading_time AS gap_end,
           date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT item, reading_time FROM stored_readings WHERE reading_time IS NOT NULL)
    QUALIFY gap_start IS NOT NULL
),
usual AS (
    SELECT item, gap_seconds AS usual_step FROM steps GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT *, (gap_seconds - 1) // usual_step AS n_missing
FROM steps JOIN usual USING (item) WHERE gap_seconds > 3 * usual_step
"""


def forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill nulls with each item's last non-null value."""
    return continuity.forward_fill(Snapshot(spark, sf_dir).stored())


FORWARD_FILL_SQL = f"""{COMMON_CTES_SQL}
SELECT item, reading_time, last_value(reading_value IGNORE NULLS) OVER so_far AS filled_value,
       max(reading_time) FILTER (reading_value IS NOT NULL) OVER so_far AS value_time
FROM current_rows WHERE reading_time IS NOT NULL WINDOW so_far AS (PARTITION BY item ORDER BY reading_time)
"""


def constant_stretches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of constant values to detect stuck sensors and measure state durations."""
    return continuity.constant_stretches(Snapshot(spark, sf_dir).stored())


CONSTANT_STRETCHES_SQL = f"""{COMMON_CTES_SQL},
marked AS (
    SELECT *, (reading_value = lag(reading_value) OVER w AND epoch(reading_time - lag(reading_time) OVER w) <= 600)
              IS NOT TRUE AS is_start
    FROM current_rows WHERE reading_time IS NOT NULL WINDOW w AS (PARTITION BY item ORDER BY reading_time)
)
SELECT item, min(reading_time) AS stretch_start, max(reading_time) AS stretch_end, reading_value, count(*) AS n_rows
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY item ORDER BY reading_time) AS stretch FROM marked)
GROUP BY item, stretch, reading_value HAVING n_rows >= 10
"""


def robust_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag spikes and sentinel values using each item's median absolute deviation (MAD)."""
    return outliers.find_robust_outliers(_read_points(spark, sf_dir))


ROBUST_OUTLIERS_SQL = f"""{COMMON_CTES_SQL},
centred AS (
    SELECT item, reading_time, reading_number, median(reading_number) OVER (PARTITION BY item) AS median_value
    FROM points
),
scaled AS (SELECT *, median(abs(reading_number - median_value)) OVER (PARTITION BY item) AS mad FROM centred)
SELECT *, 0.6745 * (reading_number - median_value) / mad AS score FROM scaled WHERE mad > 0 AND abs(score) > 3.5
"""


def item_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between items that are recorded together."""
    return correlation.compute_item_correlations(_read_points(spark, sf_dir))


ITEM_CORRELATIONS_SQL = f"""{COMMON_CTES_SQL}
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_pairs,
       CASE WHEN min(a.reading_number) < max(a.reading_number) AND min(b.reading_number) < max(b.reading_number)
            THEN corr(a.reading_number, b.reading_number) END AS correlation
FROM points a JOIN points b USING (reading_time, source_file) WHERE a.item < b.item GROUP BY 1, 2 HAVING n_pairs >= 30
"""


def deadband_thinning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a deadband filter to each series, keeping points that differ by more than 2% from the last one kept."""
    return thinning.apply_deadband_filter(_read_points(spark, sf_dir))


def level_shift_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each (item, day) series at its level shifts."""
    return segments.find_level_segments(_read_points(spark, sf_dir))


def counter_consumption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily consumption from the cumulative energy counters, accounting for resets."""
    stored_df = Snapshot(spark, sf_dir).stored()
    return compute_daily_consumption(
        extract_points(stored_df.filter(stored_df["item"].endswith(COUNTER_SUFFIX)))
    )


DAILY_CONSUMPTION_SQL = f"""{COMMON_CTES_SQL},
steps AS (
    SELECT *, lag(reading_number, 1, reading_number) OVER (PARTITION BY item ORDER BY reading_time) AS earlier
    FROM points WHERE ends_with(item, '{COUNTER_SUFFIX}') AND reading_number >= 0
)
SELECT item, reading_time::DATE AS reading_date, count(*) AS n_points,
       count(*) FILTER (reading_number < earlier) AS n_resets,
       sum(if(reading_number < earlier, reading_number, reading_number - earlier)) AS consumption
FROM steps GROUP BY 1, 2
"""
