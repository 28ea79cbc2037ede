WITH crafts AS (
    SELECT
        row_number() OVER () AS craft_no,
        ${text_field(item_type)} AS item_type,
        ${list_field(materials_used)} AS materials,
        ${bool_field(success)} AS success,
        count() OVER (PARTITION BY item_type) AS crafts_of_item
    FROM ${distinct_events}
    WHERE event_name = 'item_crafted'
)
SELECT
    item_type,
    material,
    count() AS units,
    count(DISTINCT craft_no) AS crafts,
    count() FILTER (NOT success) AS wasted_units,
    count(DISTINCT craft_no) / any_value(crafts_of_item) AS share_of_crafts
FROM (SELECT *, unnest(materials) AS material FROM crafts)
GROUP BY ALL
