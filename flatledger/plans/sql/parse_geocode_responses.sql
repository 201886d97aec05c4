SELECT query, timezone('UTC', fetched_at) AS fetched_at, http_status,
       CASE WHEN coalesce(json_valid(response), false) AND json_type(response, '$.features') = 'ARRAY'
            THEN CAST(json_array_length(response, '$.features') AS INTEGER) END AS feature_count,
       TRY_CAST(json_extract(response, '$.features[0].geometry.coordinates[1]') AS DOUBLE) AS lat,
       TRY_CAST(json_extract(response, '$.features[0].geometry.coordinates[0]') AS DOUBLE) AS lon
FROM (SELECT DISTINCT ON (query, fetched_at) * FROM geocode_responses)
