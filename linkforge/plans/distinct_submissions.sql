-- One row per submitted request.
SELECT DISTINCT ON (request_id) request_id, ts, url FROM url_submissions
