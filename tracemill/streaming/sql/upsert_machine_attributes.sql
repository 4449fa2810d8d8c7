SELECT machine_id, attribute_name, attribute_value, time_us AS changed_us FROM machine_attributes
QUALIFY NOT attribute_deleted AND row_number() OVER (
    PARTITION BY machine_id, attribute_name ORDER BY time_us DESC, attribute_deleted DESC,
    attribute_value DESC NULLS LAST
) = 1
