-- One row per logged request.
SELECT DISTINCT ON (request_id) request_id, ts, query_string, is_https FROM hit_requests
