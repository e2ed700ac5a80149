"""DuckDB SQL equivalent of the crawl manifest query."""

CRAWL_MANIFEST_GAPS = """
WITH expected AS (
    SELECT run_id, canton, page::INT AS page,
        replace(replace(url_template, '{slug}', slug), '{page}', page::VARCHAR) AS url
    FROM crawl_runs, cantons, range(1, 21) numbers(page)
    WHERE run_id IN (SELECT run_id FROM search_pages)),
fetched AS (
    SELECT DISTINCT run_id, canton, page, CASE WHEN html IS NULL THEN 'failed' ELSE 'stored' END AS outcome
    FROM search_pages),
checked AS (
    SELECT expected.*, coalesce(outcome, 'missing') AS status
    FROM expected LEFT JOIN fetched USING (run_id, canton, page))
SELECT *,
    status <> 'stored' AND bool_or(status = 'stored') OVER (PARTITION BY run_id, canton ORDER BY page DESC) AS is_gap
FROM checked
"""
