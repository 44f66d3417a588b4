"""Spark SQL reports that reference the mart only by table name."""

from pyspark.sql import DataFrame, SparkSession

_FACT_SUMMARY_SQL = """
WITH per_entity AS (
    SELECT fact_table, calculation_id, entity_id, coalesce(risk_category_id, 'NONE') AS risk_category_id,
           count(*) AS facts, sum(fact_value) AS total_value
    FROM (
        SELECT 'scheme_ri' AS fact_table, * FROM IDENTIFIER(:mart || '.scheme_ri')
        UNION ALL SELECT 'trustee_ri', * FROM IDENTIFIER(:mart || '.trustee_ri')
        UNION ALL SELECT 'stat_ki', * FROM IDENTIFIER(:mart || '.stat_ki')
    )
    -- The risk dimension is the catalogue's few dozen indicators.
    LEFT JOIN (SELECT /*+ BROADCAST */ * FROM IDENTIFIER(:mart || '.risk')) ON kri_id = indicator_id
    GROUP BY ALL
)
SELECT fact_table, calculation_id, coalesce(s.scheme_type_code, 'NONE') AS scheme_type_code, risk_category_id,
       sum(facts) AS facts, count(*) AS entities, count(coalesce(s.scheme_id, t.trustee_id)) AS registered_entities,
       sum(total_value) AS total_value
FROM per_entity
LEFT JOIN IDENTIFIER(:mart || '.scheme') s ON s.scheme_id = entity_id AND fact_table != 'trustee_ri'
LEFT JOIN IDENTIFIER(:mart || '.trustee') t ON t.trustee_id = entity_id AND fact_table = 'trustee_ri'
GROUP BY ALL
"""


def fact_summary(spark: SparkSession, database: str) -> DataFrame:
    """Count and sum each calculation's facts by fact table, scheme type and risk category."""
    return spark.sql(_FACT_SUMMARY_SQL, args={"mart": database})
