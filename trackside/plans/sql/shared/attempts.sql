SELECT DISTINCT *,
       CASE WHEN error = 'timeout' OR elapsed_ms > 30000 THEN 'timeout'
            WHEN error IS NOT NULL THEN 'transport'
            WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            ELSE 'ok' END AS outcome
FROM poll_responses
