"""DuckDB reference SQL for the split queries."""

from classmill.queries.inputs_sql import SPLIT, USABLE_SPECIMENS

SPLIT_RANDOM = """
    SELECT sample_id, if(row_number() OVER (ORDER BY md5('42:' || sample_id), sample_id)
                         <= (count(*) OVER () + 4) // 5, 'test', 'train') AS data_split
    FROM specimens"""

SPLIT_STRATIFIED = (
    f"WITH {SPLIT} SELECT sample_id, species_encoded, data_split FROM split"
)

SPLIT_THREE_WAY = f"""
    WITH {SPLIT}
    SELECT sample_id, species_encoded, if(is_validation, 'validation', data_split) AS data_split
    FROM split"""

SPLIT_STABLE_APPROX = """
    SELECT sample_id, species_encoded,
           if(md5('42:' || sample_id) < '333333333333', 'test', 'train') AS data_split
    FROM specimens"""

CLASS_WEIGHTS = f"""
    WITH {USABLE_SPECIMENS}
    SELECT sample_id, species_encoded,
           count(*) OVER () / (count(DISTINCT species_encoded) OVER ()
                               * count(*) OVER (PARTITION BY species_encoded)) AS row_weight
    FROM usable"""
