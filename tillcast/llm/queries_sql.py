"""DuckDB SQL equivalents of corpus jobs, written against views of the input tables."""

# The base32 alphabet (RFC 4648).
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

ARCHIVED_PAGES = f"""
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([substr('{_BASE32}', ('0b' || substr(bits, 5 * n + 1, 5))::INT + 1, 1)
                            FOR n IN range(32)], '') AS payload_digest,
           if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM payloads"""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT one.vec_id, other.vec_id AS partner FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
        WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95),
    reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings
        UNION SELECT partner, origin FROM reached JOIN links USING (vec_id))
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(origin) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id"""
