"""DuckDB SQL equivalents of the `profiling` plans."""

from capshare.sources.schemas import ARCHIVED_PANEL, DOUBLE

_FINITE = ", ".join(
    f"if(isfinite({field.name}), {field.name}, NULL) AS {field.name}"
    for field in ARCHIVED_PANEL
    if field.dataType == DOUBLE
)
_TRAIN = f"SELECT * REPLACE ({_FINITE}) FROM archived_panel WHERE year <> 2020"

_VALUES = f"""
SELECT * FROM (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, league_id, name, team))::DOUBLE FROM ({_TRAIN})
)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
"""

TRAINING_PANEL = f"""
SELECT * REPLACE (nullif(name, '') AS name, nullif(team, '') AS team) FROM ({_TRAIN})
"""

SEASON_MEDIAN_SHARE = f"""
SELECT year, count(salary_prop) AS n, median(salary_prop) AS median_share
FROM ({_TRAIN}) GROUP BY year
"""

_BINS = """
WITH points AS ({points}), ranges AS (
    SELECT {facet}, min(value) - if(min(value) = max(value), 0.5, 0) AS a,
           max(value) + if(min(value) = max(value), 0.5, 0) AS b, unnest(range({bins}))::INT AS bin
    FROM points WHERE value IS NOT NULL GROUP BY {facet}
), bins AS (
    SELECT {facet}, bin, a + bin * ((b - a) / {bins}) AS lo,
           if(bin = {bins} - 1, b, a + (bin + 1) * ((b - a) / {bins})) AS hi
    FROM ranges
)
SELECT {facet}, bin, lo, hi, count(*) FILTER (lo <= value AND (value < hi OR bin = {bins} - 1)) AS n
FROM bins JOIN points USING ({facet}) GROUP BY ALL
"""

HISTOGRAM = _BINS.format(
    points=f"""FROM ({_VALUES})
        WHERE column_name IN ('salary_prop', 'value_over_replacement_player', 'win_shares')""",
    facet="column_name",
    bins=30,
)

FACET_HISTOGRAM = _BINS.format(
    points=f"SELECT year, salary_prop AS value FROM ({_TRAIN})", facet="year", bins=10
)

CORR_MATRIX = f"""
WITH points AS ({_VALUES}), names AS (
    SELECT unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM (SELECT list_filter({ARCHIVED_PANEL.names},
                             lambda c: c NOT IN ('row_id', 'league_id', 'name', 'team')) AS header)
), measured AS (
    SELECT x.column_name AS col_x, y.column_name AS col_y, count(*) AS n,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS corr
    FROM points x JOIN points y USING (row_id) GROUP BY ALL
)
SELECT x.column_name AS col_x, y.column_name AS col_y, coalesce(n, 0) AS n, corr,
       x.place > y.place AS below_diagonal
FROM names x JOIN names y ON true
LEFT JOIN measured ON measured.col_x = x.column_name AND measured.col_y = y.column_name
"""

FACET_POINTS = f"""
WITH train AS ({_TRAIN})
SELECT * FROM (
    SELECT 'vorp_share' AS plot, row_id, year, value_over_replacement_player AS x, salary_prop AS y
    FROM train
    UNION ALL SELECT 'win_shares_share', row_id, year, win_shares, salary_prop FROM train
    UNION ALL SELECT 'win_shares_vorp', row_id, year, win_shares, value_over_replacement_player
    FROM train
    UNION ALL SELECT 'rating_share', row_id, year, player_efficiency_rating, salary_prop
    FROM train WHERE player_efficiency_rating BETWEEN 0 AND 30
) WHERE x IS NOT NULL AND y IS NOT NULL
"""

# Interpolate explicitly so that a quantile between equal values is exactly that value.
_QUARTILES = """
list_transform([0, 0.25, 0.5, 0.75, 1], lambda p:
    sorted[floor(p * (len(sorted) - 1))::INT + 1]
    + (sorted[ceil(p * (len(sorted) - 1))::INT + 1] - sorted[floor(p * (len(sorted) - 1))::INT + 1])
      * ((p * (len(sorted) - 1)) % 1))
"""

QUANTILE_BINS = f"""
WITH points AS (
    SELECT row_id, column_name AS predictor, value FROM ({_VALUES})
    WHERE column_name IN ('player_efficiency_rating', 'points', 'assists', 'turnover_percentage',
                          'personal_fouls')
), cuts AS (
    SELECT predictor, {_QUARTILES} AS edges
    FROM (SELECT predictor, list(value ORDER BY value) AS sorted FROM points GROUP BY predictor)
)
SELECT row_id, predictor, value,
       (edges[2] < value)::INT + (edges[3] < value)::INT + (edges[4] < value)::INT AS bin,
       edges[bin + 1] AS lo, edges[bin + 2] AS hi
FROM points JOIN cuts USING (predictor) WHERE list_unique(edges) = 5
"""

_FENCED = f"""
WITH binned AS (
    SELECT predictor, row_id, bin, lo, hi, name, year, salary_prop
    FROM ({QUANTILE_BINS}) JOIN archived_panel USING (row_id) WHERE isfinite(salary_prop)
), boxes AS (
    SELECT predictor, bin, {_QUARTILES} AS box
    FROM (SELECT predictor, bin, list(salary_prop ORDER BY salary_prop) AS sorted
          FROM binned GROUP BY ALL)
)
SELECT binned.*, box[2] AS q1, box[3] AS median, box[4] AS q3,
       q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
FROM binned JOIN boxes USING (predictor, bin)
"""

TARGET_BY_QUARTILE = f"""
SELECT predictor, bin, lo, hi, count(*) AS n, q1, median, q3,
       least(min(salary_prop) FILTER (salary_prop >= fence_lo), q1) AS whisker_lo,
       greatest(max(salary_prop) FILTER (salary_prop <= fence_hi), q3) AS whisker_hi,
       count(*) FILTER (salary_prop NOT BETWEEN fence_lo AND fence_hi) AS n_outliers
FROM ({_FENCED}) GROUP BY predictor, bin, lo, hi, q1, median, q3
"""

BOX_OUTLIERS = f"""
SELECT predictor, row_id, bin, name, year, salary_prop,
       if(salary_prop < fence_lo, 'low', 'high') AS side,
       if(salary_prop < fence_lo, fence_lo, fence_hi) AS fence
FROM ({_FENCED}) WHERE salary_prop NOT BETWEEN fence_lo AND fence_hi
"""

PROFILE_CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{section}' AS section, count(*) AS n_rows,"
    f" coalesce(sum({column}), 0)::DOUBLE AS control_total FROM ({query})"
    for section, column, query in [
        ("histogram", "n", HISTOGRAM),
        ("facet_histogram", "n", FACET_HISTOGRAM),
        ("season_median_share", "median_share", SEASON_MEDIAN_SHARE),
        ("corr_matrix", "corr", CORR_MATRIX),
        ("facet_points", "y", FACET_POINTS),
        ("target_by_quartile", "median", TARGET_BY_QUARTILE),
    ]
)
