"""DuckDB reference SQL for corpus queries. Expects the corpus tables to be registered as views."""

TARGET_SIMILARITY_SQL = r"""
WITH good AS (
    SELECT doc_id FROM labels WHERE quality IN (0, 1) GROUP BY doc_id HAVING avg(quality) >= 0.5
), texts AS (
    SELECT doc_id, (doc_id IN (FROM good))::INT AS counted,
           regexp_extract_all(
               coalesce(text, ''), '[[:punct:]]+|[^[:punct:][:space:]]+'
           ) AS words
    FROM documents
), vocabulary AS (
    SELECT word FROM (SELECT unnest(words) AS word FROM texts WHERE counted = 1)
    GROUP BY word HAVING count(*) >= 2
), placed AS (
    SELECT doc_id, counted, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), tokens AS (
    SELECT doc_id, counted, place, if(word IN (FROM vocabulary), word, '<unknown>') AS word
    FROM placed
    UNION ALL
    SELECT doc_id, counted, len(words) + 1, '<boundary>' FROM texts
), pairs AS (
    SELECT *, sum(counted) OVER same - counted AS target, count(*) OVER same - 1 AS background
    FROM (
        SELECT *, lag(word, 1, '<boundary>') OVER (PARTITION BY doc_id ORDER BY place) AS before
        FROM tokens
    )
    WINDOW same AS (PARTITION BY before, word)
), singles AS (
    SELECT word, sum(counted) AS target, count(*) AS background,
           sum(sum(counted)) OVER () AS target_total, sum(count(*)) OVER () AS background_total,
           (SELECT count(*) + 2 FROM vocabulary) AS size
    FROM tokens GROUP BY word
), chances AS (
    SELECT doc_id, counted,
           (w.target - counted + 1) / (w.target_total - counted + w.size) AS target_alone,
           w.background / (w.background_total - 1 + w.size) AS background_alone,
           (p.target + 2000 * target_alone) / (b.target - counted + 2000) AS under_target,
           (p.background + 2000 * background_alone) / (b.background - 1 + 2000) AS under_background
    FROM pairs p JOIN singles b ON b.word = p.before JOIN singles w ON w.word = p.word
), losses AS (
    SELECT doc_id, counted = 1 AS in_target, count(*) AS tokens,
           -favg(log2(under_target)) AS target_loss,
           -favg(log2(under_background)) AS background_loss
    FROM chances GROUP BY doc_id, counted
)
SELECT *, target_loss - background_loss AS score FROM losses
"""
