"""DuckDB reference SQL for the queries in `text`."""

from fleetlife.schema import READINGS

_TOKENS = r"regexp_extract_all(line_text, '[^ \t\r]+')"
_INTEGER = "[0-9]{1,18}"
_READING = "NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TYPED_READINGS = ", ".join(
    f"if(isfinite(try_cast(tokens[{index}] AS DOUBLE)), try_cast(tokens[{index}] AS DOUBLE), NULL) AS {name}"
    for index, name in enumerate(READINGS, start=3)
)

TELEMETRY_ROWS = f"""
SELECT set_id, file_kind, line_no, try_cast(tokens[1] AS BIGINT) AS unit,
       try_cast(tokens[2] AS BIGINT) AS cycle_no, {_TYPED_READINGS}
FROM (SELECT *, {_TOKENS} AS tokens FROM telemetry_lines)
WHERE len(tokens) BETWEEN 2 AND 26
  AND len([token FOR token IN tokens[:2] IF NOT regexp_full_match(token, '{_INTEGER}')]) = 0
  AND len([token FOR token IN tokens[3:] IF NOT regexp_full_match(token, '{_READING}')]) = 0
"""

TRUTH_VALUES = f"""
SELECT set_id, row_number() OVER (PARTITION BY set_id ORDER BY line_no) AS unit,
       if(len(tokens) = 1 AND regexp_full_match(tokens[1], '{_INTEGER}'), tokens[1], NULL)::BIGINT AS rul
FROM (SELECT *, {_TOKENS} AS tokens FROM rul_lines)
WHERE len(tokens) > 0
"""

TRUTH_BY_POSITION = f"""
WITH truth AS ({TRUTH_VALUES}),
units AS (
    SELECT set_id, unit, row_number() OVER (PARTITION BY set_id ORDER BY unit) AS position_no,
           max(cycle_no) AS last_cycle, count(*) OVER (PARTITION BY set_id) AS n_units
    FROM ({TELEMETRY_ROWS}) WHERE file_kind = 'test' GROUP BY set_id, unit),
checked AS (
    SELECT * EXCLUDE (n_units),
           n_units = (SELECT count(*) FROM truth WHERE truth.set_id = units.set_id) AS counts_agree
    FROM units)
SELECT checked.*, if(counts_agree, rul, NULL) AS rul
FROM checked LEFT JOIN truth ON truth.set_id = checked.set_id AND truth.unit = position_no
"""

LINE_COUNTS = f"""
WITH lines AS (
    SELECT set_id, file_kind, count(*) AS n_lines, count(*) FILTER (len({_TOKENS}) = 0) AS n_blank
    FROM (FROM telemetry_lines UNION ALL BY NAME SELECT *, 'truth' AS file_kind FROM rul_lines)
    GROUP BY ALL),
good AS (
    SELECT set_id, file_kind, unit, cycle_no FROM ({TELEMETRY_ROWS})
    UNION ALL SELECT set_id, 'truth', unit, 0 FROM ({TRUTH_VALUES}) WHERE rul IS NOT NULL),
cycles AS (SELECT *, count(*) AS n_good FROM good GROUP BY ALL)
SELECT set_id, file_kind, n_lines, n_blank,
       (n_lines - n_blank - coalesce(sum(n_good), 0))::BIGINT AS n_rejected,
       coalesce(sum(n_good - 1), 0)::BIGINT AS n_superseded,
       count(unit) AS n_stored, count(DISTINCT unit) AS n_units
FROM lines LEFT JOIN cycles USING (set_id, file_kind)
GROUP BY set_id, file_kind, n_lines, n_blank
"""
