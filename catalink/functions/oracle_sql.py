"""SQL fragments that state the trigram encoder and cosine ranking in plain SQL.

Queries that embed text carry a reference SQL of what they return; these
fragments let that SQL spell out the encoder once. The SQL targets DuckDB over
the same named tables and is used only to check results.
"""

from __future__ import annotations


def trigram_ctes(name: str, source: str, id_expr: str, text_expr: str) -> str:
    """CTEs ``<name>_text(id, t)``, ``<name>_counts(id, b, c)`` and ``<name>_norms(id, norm)``."""
    return f"""
{name}_text AS (
  SELECT id, ' ' || CASE WHEN len(string_split(t0, ' ')) > 512
                         THEN array_to_string(string_split(t0, ' ')[1:512], ' ') ELSE t0 END || ' ' AS t
  FROM (SELECT {id_expr} AS id,
               trim(regexp_replace(upper(coalesce({text_expr}, '')), '[^A-Z0-9]+', ' ', 'g')) AS t0
        FROM {source}) s
),
{name}_grams AS (
  SELECT id, (('0x' || substr(md5(substr(t, i, 3)), 1, 8))::BIGINT) % 768 AS b
  FROM (SELECT id, t, unnest(range(1, length(t) - 1)) AS i FROM {name}_text) g
),
{name}_counts AS (SELECT id, b, count(*) AS c FROM {name}_grams GROUP BY id, b),
{name}_norms AS (
  SELECT x.id, sqrt(coalesce(sum(c.c * c.c), 0)::DOUBLE) AS norm
  FROM {name}_text x LEFT JOIN {name}_counts c ON c.id = x.id GROUP BY x.id
)"""


def cosine_ctes(name: str, left: str, right: str) -> str:
    """CTE ``<name>(qid, iid, score)`` over every (left, right) id pair, zero scores included."""
    return f"""
{name}_dot AS (
  SELECT l.id AS qid, r.id AS iid, sum(l.c * r.c) AS dot
  FROM {left}_counts l JOIN {right}_counts r ON l.b = r.b GROUP BY l.id, r.id
),
{name} AS (
  SELECT ln.id AS qid, rn.id AS iid,
         CASE WHEN ln.norm = 0 OR rn.norm = 0 THEN 0.0
              ELSE coalesce(d.dot, 0) / (ln.norm * rn.norm) END AS score
  FROM {left}_norms ln CROSS JOIN {right}_norms rn
  LEFT JOIN {name}_dot d ON d.qid = ln.id AND d.iid = rn.id
)"""


RANK_KEY = "floor(score * 1000000.0 + 0.5)"
