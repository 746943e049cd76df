-- Each row of a relation named messages, with maps from its JSON keys to text and finite numbers.
WITH
    objects AS MATERIALIZED (
        SELECT
            seq,
            if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object,
            map_entries(object::JSON::MAP(VARCHAR, JSON)) AS fields
        FROM messages
    ),
    typed AS MATERIALIZED (
        SELECT
            seq,
            object IS NULL AS corrupt,
            map_from_entries([(field.key, field.value ->> '$') FOR field IN fields]) AS text,
            map_from_entries([
                (field.key, field.value::VARCHAR::DOUBLE)
                FOR field IN fields
                IF isfinite(try_cast(field.value::VARCHAR AS DOUBLE))
            ]) AS number
        FROM objects
    )
SELECT * FROM typed
