"""DuckDB reference SQL for the data queries."""

from classmill.queries.inputs_sql import (
    CLEANED_MEASUREMENTS,
    HISTORY,
    MEASUREMENTS,
    RECORDS,
    class_name,
    format_each,
)

SCAN_SNAPSHOT = f"""
    WITH {HISTORY}
    SELECT sample_id, snapshot_version AS written_in, event_timestamp,
           {format_each("{0}", MEASUREMENTS)}, species_encoded
    FROM history WHERE snapshot_version <= 6
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY sample_id ORDER BY snapshot_version DESC, change_id DESC NULLS LAST)"""

TRAINING_SET_AS_OF = f"""
    WITH {HISTORY},
    probes AS (SELECT DISTINCT run_id, sample_id, started_at
               FROM run_predictions JOIN training_runs USING (run_id))
    SELECT run_id, p.sample_id, coalesce(NOT is_delete, false) AS found,
           if(found, event_timestamp, NULL) AS feature_time,
           {format_each("if(found, h.{0}, NULL) AS {0}", (*MEASUREMENTS, "species_encoded"))}
    FROM probes p LEFT JOIN history h ON h.sample_id = p.sample_id AND event_timestamp <= started_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, p.sample_id
        ORDER BY event_timestamp DESC, change_id DESC NULLS LAST)"""

INGEST_CSV_UPLOADS = """
    WITH split_lines AS (
        SELECT file_name, line_no,
               [if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) FOR c IN
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS found
        FROM upload_lines WHERE line_no <> 1 AND line_text <> ''),
    counted AS (SELECT *, if(len(found) = 6, found, NULL) AS cells FROM split_lines),
    typed AS (
        SELECT *,
               [if(regexp_full_match(c, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(try_cast(c AS DOUBLE)), try_cast(c AS DOUBLE), NULL)
                FOR c IN cells] AS numbers
        FROM counted)
    SELECT file_name, line_no, nullif(cells[1], '') AS plant_tag, numbers[2] AS sepal_length,
           numbers[3] AS sepal_width, numbers[4] AS petal_length, numbers[5] AS petal_width,
           nullif(cells[6], '') AS remark,
           CASE WHEN cells IS NULL THEN 'field_count'
                WHEN list_bool_or([numbers[i] IS NULL AND trim(cells[i], ' ') <> ''
                                   FOR i IN [2, 3, 4, 5]]) THEN 'not_a_number'
                WHEN list_count(numbers[2:5]) < 4 THEN 'missing_value' END AS problem
    FROM typed"""

EXPORT_TABLE_CSV = f"""
    SELECT sample_id, event_timestamp, site_id, {CLEANED_MEASUREMENTS}, species_encoded,
           nullif(species, '') AS species, nullif(remark, '') AS remark
    FROM specimens"""

RECORDS_TO_ROWS = f"WITH {RECORDS} SELECT * FROM records"

_KNOWN_NAME = "species IN ('velmia', 'orvane', 'tesmora')"
_CHECKS = [
    *(
        ("missing", name, f"NOT coalesce(isfinite({name}), false)")
        for name in MEASUREMENTS
    ),
    ("missing", "species_encoded", "species_encoded IS NULL"),
    ("missing", "species", "species IS NULL"),
    ("unknown_class", "species_encoded", "species_encoded NOT IN (0, 1, 2)"),
    ("unknown_class", "species", f"NOT {_KNOWN_NAME}"),
    (
        "name_mismatch",
        "species",
        f"{_KNOWN_NAME} AND species <> {class_name('species_encoded')}",
    ),
]

DATA_CHECKS = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, '{column}' AS column_name,
               count(*) FILTER ({failure_condition}) AS failed_rows, count(*) AS total_rows,
               failed_rows = 0 AS passed
        FROM specimens""" for check, column, failure_condition in _CHECKS
)

CLASS_DISTRIBUTION = f"""
    SELECT species_encoded, {class_name("species_encoded")} AS class_name, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER () AS share
    FROM specimens GROUP BY species_encoded"""

LABEL_DECODE = f"""
    SELECT DISTINCT change_id, sample_id, species_encoded,
           {class_name("species_encoded")} AS class_name
    FROM specimen_changes"""
