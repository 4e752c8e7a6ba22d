"""Pieces shared by the reference SQL of the jobs, in DuckDB (RE2) syntax."""

from listing_risk.functions.text import WHITESPACE

# Leading or trailing white space as Python's str.strip() sees it.
EDGE_WS = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"

# A letter, digit or underscore.
WORD = r"[\pL\pN_]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE_WS}', '', 'g')"


def price_sql(expr: str) -> str:
    digits = (
        f"regexp_extract(replace(replace({expr}, '$', ''), ',', ''), "
        r"'^[ \t]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t]*$', 1)"
    )
    return f"TRY_CAST(NULLIF({digits}, '') AS INTEGER)"


def postal_sql(expr: str) -> str:
    pattern = rf"(?:^|[^\pL\pN_])([A-Z][0-9][A-Z]) ?[0-9][A-Z][0-9](?:$|[^\pL\pN_])"
    return f"NULLIF(regexp_extract(upper({expr}), '{pattern}', 1), '')"


def tag_sql(expr: str) -> str:
    low = f"lower({expr})"
    start = rf"(?:^|[^\pL\pN_])"
    end = rf"(?:$|[^\pL\pN_])"
    hits = ", ".join(
        [
            f"CASE WHEN regexp_matches({low}, '{start}mou?ld') THEN 'Mold' END",
            f"CASE WHEN regexp_matches({low}, '{start}basement leak') THEN 'Basement Leaks' END",
            f"CASE WHEN regexp_matches({low}, '{start}flood zone') THEN 'Flood Zone' END",
            f"CASE WHEN regexp_matches({low}, '{start}water damage') THEN 'Water Damage' END",
            f"CASE WHEN regexp_matches({low}, '{start}as-is{end}') THEN 'As-is' END",
        ]
    )
    return (
        f"CASE WHEN {expr} IS NULL OR length({expr}) < 20 THEN 'N/A' "
        f"ELSE coalesce(nullif(concat_ws(', ', {hits}), ''), 'Clean') END"
    )


def high_risk_sql(expr: str) -> str:
    low = f"lower({expr})"
    return (
        f"({expr} IS NULL OR NOT (contains({low}, 'clean') OR contains({low}, 'none') "
        f"OR contains({low}, 'n/a')))"
    )


def reply_flags_sql(content: str, error: str) -> str:
    cut = rf"regexp_replace(coalesce({content}, ''), '(?s)(?:\n|Based on|Here is).*', '')"
    return f"CASE WHEN {error} IS NOT NULL THEN 'Error: ' || {error} ELSE {clean_sql(cut)} END"


def clean_sql(expr: str) -> str:
    text = f"split_part({strip_sql(expr)}, chr(10), 1)"
    for prefix in ("Output:", "Keywords:", "Risk Keywords:", "Red Flags:"):
        text = f"replace({text}, '{prefix}', '')"
    return strip_sql(text)


# Every daily record of every climate response, with the columns the jobs use.
OBSERVATIONS_CTE = """obs AS (
    SELECT file_name,
           f.id AS feature_id,
           f.properties.STN_ID AS station_id,
           f.properties.LOCAL_DATE AS local_date,
           f.properties.LOCAL_YEAR AS year,
           CAST(f.properties.MAX_TEMPERATURE AS FLOAT) AS max_temp,
           CAST(f.properties.MIN_TEMPERATURE AS FLOAT) AS min_temp,
           CAST(f.properties.TOTAL_PRECIPITATION AS FLOAT) AS precip
    FROM (SELECT file_name, unnest(features) AS f FROM climate_snapshots)
)"""

# Per-area statistics of the filled observations.
AREA_STATS_CTE = """area_stats AS (
    SELECT s.fsa_link,
           avg(CAST(coalesce(o.max_temp, 0) AS DOUBLE)) AS avg_max_temp,
           sum(CAST(coalesce(o.precip, 0) AS DOUBLE)) AS total_annual_precip
    FROM obs o JOIN weather_stations s ON o.station_id = s.station_id
    WHERE s.fsa_link IS NOT NULL
    GROUP BY s.fsa_link
)"""
