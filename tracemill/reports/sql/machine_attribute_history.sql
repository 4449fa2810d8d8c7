WITH winners AS (
    SELECT * FROM machine_attributes
    QUALIFY row_number() OVER (
        PARTITION BY machine_id, attribute_name, time_us ORDER BY attribute_deleted DESC,
        attribute_value DESC NULLS LAST
    ) = 1
), settings AS (
    SELECT *, (SELECT min(n.time_us) FROM winners n
        WHERE n.machine_id = w.machine_id AND n.attribute_name = w.attribute_name AND n.time_us > w.time_us
        AND (n.attribute_deleted OR n.attribute_value IS DISTINCT FROM w.attribute_value)) AS to_us
    FROM winners w WHERE NOT attribute_deleted
)
SELECT machine_id, attribute_name, min(time_us) AS from_us, to_us, attribute_value FROM settings GROUP BY ALL
