"""DuckDB SQL stating what the jobs return, used as an independent check.

Each constant is one query over the tables registered as views under their
names (notice_pages, notices, model_replies). The feed queries share one CTE
prelude that decodes pages with DuckDB's JSON functions, so the check does not
reuse any Spark expression. Report parameters equal the jobs' defaults.
"""

from __future__ import annotations

from noticeflow.schema import NESTED_FIELDS, TOP_FIELDS

# The 29 code points Python's str.strip() removes, as a DuckDB string.
_WS = "||".join(
    f"chr({c})"
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _field(path: str, kind: str) -> str:
    p = f"'$.{path}'"
    if kind == "text":
        return f"nullif(trim(json_extract_string(rec, {p}), {_WS}), '')"
    if kind == "raw":
        return f"json_extract_string(rec, {p})"
    if kind == "long":
        return f"CASE WHEN json_type(rec, {p}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, {p}) AS BIGINT) END"
    if kind == "money":
        return f"CASE WHEN json_type(rec, {p}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(rec, {p}) AS DOUBLE) END"
    if kind == "bool":
        return f"CASE WHEN json_type(rec, {p}) = 'BOOLEAN' THEN CAST(json_extract_string(rec, {p}) AS BOOLEAN) END"
    raise ValueError(kind)


def _nested(parent: str, leaves) -> str:
    parts = ", ".join(
        f"{s} := CASE WHEN json_type(rec, '$.{parent}') = 'OBJECT' THEN {_field(parent + '.' + r, k)} END"
        for s, r, k in leaves)
    return f"struct_pack({parts})"


_NORMALIZED = ",\n    ".join(
    [f"{_field(r, k)} AS {s}" for s, r, k in TOP_FIELDS]
    + [f"{_nested(p, leaves)} AS {s}" for s, p, leaves in NESTED_FIELDS]
)

INGESTED = ", ".join([s for s, _, _ in TOP_FIELDS] + [s for s, _, _ in NESTED_FIELDS])
NOTICE_COLS = INGESTED + ", segmento_mei"

# Pages -> counted pages -> run verdicts -> accepted records -> normalized.
FEED_PRELUDE = f"""
WITH pg AS (
  SELECT *,
    CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
         WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'object'
         ELSE 'bad' END AS body_state
  FROM notice_pages
), pm AS (
  SELECT *,
    CASE WHEN body_state = 'object' THEN TRY_CAST(json_extract_string(body, '$.paginasRestantes') AS BIGINT) END AS remaining,
    CASE WHEN body_state = 'object' THEN coalesce(json_array_length(body, '$.data'), 0) ELSE 0 END AS n_records
  FROM pg
), counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id, page) AS copies,
      row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, http_status DESC, body DESC) AS rn
    FROM pm) WHERE rn = 1
), ended AS (
  SELECT *, (body_state = 'empty' OR (body_state = 'object' AND coalesce(remaining, 0) = 0)) AS ends FROM counted
), runend AS (
  SELECT run_id, min(CASE WHEN ends THEN page END) AS end_page FROM ended GROUP BY run_id
), scoped AS (
  SELECT e.*, r.end_page, (r.end_page IS NULL OR e.page <= r.end_page) AS in_scope
  FROM ended e JOIN runend r USING (run_id)
), verdict AS (
  SELECT run_id, any_value(end_page) AS end_page,
    coalesce(any_value(end_page) IS NOT NULL
      AND count(*) FILTER (WHERE in_scope AND page >= 1) = any_value(end_page)
      AND count(*) FILTER (WHERE in_scope AND page >= 1 AND http_status = 200 AND body_state <> 'bad') = any_value(end_page), false) AS accepted,
    count(*) FILTER (WHERE in_scope AND http_status <> 200) AS http_errors,
    count(*) FILTER (WHERE in_scope AND http_status = 200 AND body_state = 'bad') AS bad_bodies,
    sum(CASE WHEN in_scope THEN n_records ELSE 0 END) AS scope_records
  FROM scoped GROUP BY run_id
), acc_pages AS (
  SELECT s.* FROM scoped s JOIN verdict v USING (run_id) WHERE v.accepted AND s.in_scope AND s.page >= 1
), records AS (
  SELECT run_id, page, window_start, window_end, modality_code, fetched_at,
    CAST(unnest(range(CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT))) AS INTEGER) AS pos,
    unnest(coalesce(CAST(json_extract(body, '$.data') AS JSON[]), CAST([] AS JSON[]))) AS rec
  FROM acc_pages WHERE body_state = 'object'
), norm AS (
  SELECT run_id, page, pos, window_start, window_end, modality_code, fetched_at,
    CAST(rec AS VARCHAR) AS record_json,
    {_NORMALIZED}
  FROM records
), lww AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY run_id DESC, page DESC, pos DESC) AS rn,
      count(*) OVER (PARTITION BY numero_controle_pncp) AS arrivals
    FROM norm) WHERE rn = 1
)
"""

PAGED_SCAN = FEED_PRELUDE + """
SELECT s.run_id, s.page, v.accepted, s.ends, CAST(s.n_records AS INTEGER) AS records
FROM scoped s JOIN verdict v USING (run_id) WHERE s.in_scope
"""

RUN_HEALTH = FEED_PRELUDE + """
SELECT s.run_id, any_value(s.modality_code) AS modality_code, any_value(s.window_start) AS window_start,
  any_value(s.window_end) AS window_end, CAST(count(DISTINCT s.page) AS INTEGER) AS pages_landed,
  CAST(max(CASE WHEN s.page = 1 AND s.http_status = 200 AND s.body_state <> 'bad' THEN 1 + coalesce(s.remaining, 0) END) AS INTEGER) AS pages_expected,
  any_value(v.accepted) AS accepted,
  CASE WHEN any_value(v.accepted) THEN NULL WHEN any_value(v.http_errors) > 0 THEN 'http_error'
       WHEN any_value(v.bad_bodies) > 0 THEN 'bad_body' ELSE 'missing_page' END AS reason,
  CAST(any_value(v.scope_records) AS BIGINT) AS records
FROM scoped s JOIN verdict v USING (run_id) GROUP BY s.run_id
"""

PAGE_RECORDS = FEED_PRELUDE + "SELECT run_id, page, pos, record_json FROM norm"

SOURCE_WINDOW = FEED_PRELUDE + """
SELECT run_id, page, pos, record_json FROM norm
WHERE modality_code = 1
  AND strptime(window_start, '%Y%m%d') BETWEEN DATE '2026-04-01' AND DATE '2026-04-06'
  AND strptime(window_end, '%Y%m%d') BETWEEN DATE '2026-04-01' AND DATE '2026-04-06'
"""

CONCAT_PAGES = FEED_PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY run_id, page, pos) AS BIGINT) AS arrival, run_id, page, pos FROM norm
"""

NORMALIZE_RECORDS = FEED_PRELUDE + f"SELECT run_id, page, pos, {INGESTED} FROM norm"

NESTED_REBUILD = FEED_PRELUDE + "SELECT run_id, page, pos, orgao_entidade, unidade_orgao, amparo_legal FROM norm"

CLEAN_TEXT = FEED_PRELUDE + "SELECT run_id, page, pos, objeto_compra FROM norm"

NULL_KEY_COLLAPSE = FEED_PRELUDE + """
SELECT run_id, count(*) AS null_key_records FROM norm WHERE numero_controle_pncp IS NULL GROUP BY run_id
"""

LAST_WRITE_WINS = FEED_PRELUDE + f"SELECT {INGESTED}, CAST(arrivals AS BIGINT) AS arrivals FROM lww"

MERGE_MATCH = FEED_PRELUDE + """
SELECT coalesce(w.numero_controle_pncp, n.numero_controle_pncp) AS numero_controle_pncp,
  n.in_store IS NOT NULL AS in_store, w.in_batch IS NOT NULL AS in_batch,
  CASE WHEN n.in_store AND w.in_batch THEN 'update' WHEN w.in_batch THEN 'insert' ELSE 'keep' END AS outcome
FROM (SELECT numero_controle_pncp, true AS in_store FROM notices) n
FULL OUTER JOIN (SELECT numero_controle_pncp, true AS in_batch FROM lww) w
  ON n.numero_controle_pncp IS NOT DISTINCT FROM w.numero_controle_pncp
"""


def _merged(batch: str) -> str:
    cols = ",\n  ".join(
        f"CASE WHEN b.in_batch THEN b.{c} ELSE s.{c} END AS {c}" for c in INGESTED.split(", "))
    return f"""
SELECT {cols},
  s.segmento_mei
FROM (SELECT *, true AS in_store FROM notices) s
FULL OUTER JOIN (SELECT *, true AS in_batch FROM {batch}) b
  ON s.numero_controle_pncp IS NOT DISTINCT FROM b.numero_controle_pncp
"""


INGEST_RUN = FEED_PRELUDE + _merged("lww")

INGEST_DRY_RUN = FEED_PRELUDE + """
SELECT count(*) AS raw_records_count, count(*) AS transformed_records_count,
  CAST(NULL AS BIGINT) AS processed_records_count FROM norm
"""

INGEST_COUNTS = FEED_PRELUDE + f"""
, merged AS ({_merged("lww")})
SELECT (SELECT count(*) FROM norm) AS raw_records_count,
  (SELECT count(*) FROM norm) AS transformed_records_count,
  (SELECT count(*) FROM norm) AS processed_records_count,
  (SELECT count(*) FROM notices) AS stored_before,
  (SELECT count(*) FROM merged) AS stored_after,
  (SELECT count(*) FROM norm) - (SELECT count(*) FROM lww) AS collapsed
"""


def _lww_of(runs_sql: str) -> str:
    return f"""
, chosen AS ({runs_sql})
, lww_sub AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY run_id DESC, page DESC, pos DESC) AS rn
    FROM norm WHERE run_id IN (SELECT run_id FROM chosen)) WHERE rn = 1
)
"""


BACKFILL_INGEST = FEED_PRELUDE + _lww_of("""
  SELECT DISTINCT run_id FROM counted WHERE modality_code = 6
    AND strptime(window_start, '%Y%m%d') BETWEEN DATE '2026-01-05' AND DATE '2026-03-31'
    AND strptime(window_end, '%Y%m%d') BETWEEN DATE '2026-01-05' AND DATE '2026-03-31'
""") + _merged("lww_sub")

UPSERT_NOTICES = FEED_PRELUDE + _lww_of(
    "SELECT max(run_id) AS run_id FROM verdict WHERE accepted") + _merged("lww_sub")

SNAPSHOT_AS_OF = FEED_PRELUDE + _lww_of("""
  SELECT run_id FROM notice_pages GROUP BY run_id
  HAVING min(fetched_at) <= TIMESTAMPTZ '2026-04-10 07:20:00+00'
""") + _merged("lww_sub")


def _feed_flags(today: str, yesterday: str) -> str:
    return f"""
, flags AS (
  SELECT numero_controle_pncp,
    bool_or(starts_with(data_publicacao_pncp, '{today}')) AS t,
    bool_or(starts_with(data_publicacao_pncp, '{yesterday}')) AS y
  FROM norm WHERE numero_controle_pncp IS NOT NULL AND numero_controle_pncp <> ''
    AND (starts_with(data_publicacao_pncp, '{today}') OR starts_with(data_publicacao_pncp, '{yesterday}'))
  GROUP BY numero_controle_pncp
)
"""


_COUNTS = """
SELECT count(*) FILTER (WHERE y) AS total_ontem, count(*) FILTER (WHERE t) AS total_hoje,
  count(*) FILTER (WHERE t AND NOT y) AS novas_oportunidades, count(*) FILTER (WHERE y AND NOT t) AS encerradas
FROM flags
"""

COMPARISON_COUNTS = FEED_PRELUDE + _feed_flags("2026-04-10", "2026-04-09") + _COUNTS
KEYS_ADDED = FEED_PRELUDE + _feed_flags("2026-04-10", "2026-04-09") + \
    "SELECT numero_controle_pncp FROM flags WHERE t AND NOT y"
KEYS_REMOVED = FEED_PRELUDE + _feed_flags("2026-04-10", "2026-04-09") + \
    "SELECT numero_controle_pncp FROM flags WHERE y AND NOT t"

LATE_ARRIVALS = FEED_PRELUDE + """
, d AS (
  SELECT run_id, page, pos, numero_controle_pncp, left(data_publicacao_pncp, 10) AS day,
    TRY_CAST(try_strptime(left(data_publicacao_pncp, 10), '%Y-%m-%d') AS DATE) AS dd,
    CAST(strptime(window_start, '%Y%m%d') AS DATE) AS ws, CAST(strptime(window_end, '%Y%m%d') AS DATE) AS we
  FROM norm
)
SELECT run_id, page, pos, numero_controle_pncp, day, CAST(ws - dd AS INTEGER) AS days_late
FROM d WHERE dd IS NOT NULL AND (dd < ws OR dd > we)
"""

# ---- stored table -----------------------------------------------------------

NOTICE_TABLE_SCAN = """
SELECT count(*) AS rows, count(*) FILTER (WHERE numero_controle_pncp IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT numero_controle_pncp FROM notices WHERE numero_controle_pncp IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
  count(*) FILTER (WHERE orgao_entidade IS NULL OR unidade_orgao IS NULL OR amparo_legal IS NULL) AS null_structs,
  count(*) FILTER (WHERE segmento_mei IS NOT NULL AND segmento_mei NOT IN (
    'Alimentação e Bebidas', 'Construção Civil e Reformas', 'Tecnologia da Informação e Comunicação',
    'Limpeza e Conservação', 'Manutenção e Reparos', 'Transporte e Logística', 'Educação e Treinamento',
    'Saúde e Bem-estar', 'Comércio em Geral', 'Artesanato e Manufatura', 'Serviços Administrativos',
    'Outros')) AS labels_outside
FROM notices
"""

KEY_VIOLATIONS = """
SELECT numero_controle_pncp, count(*) AS rows FROM notices GROUP BY 1 HAVING count(*) > 1
"""

NESTED_PROJECT = """
SELECT numero_controle_pncp, objeto_compra, data_encerramento_proposta, valor_total_estimado, modalidade_nome,
  unidade_orgao.municipio_nome AS municipio_nome, unidade_orgao.uf_sigla AS uf_sigla FROM notices
"""

DEADLINE_WINDOW = """
SELECT numero_controle_pncp, data_encerramento_proposta FROM notices
WHERE data_encerramento_proposta >= '2026-04-06T12:00:00' AND data_encerramento_proposta <= '2026-04-13T12:00:00'
"""

PUBLISHED_ON_DAY = """
SELECT numero_controle_pncp, data_publicacao_pncp FROM notices WHERE starts_with(data_publicacao_pncp, '2026-03-31')
"""

VALID_KEYS = "SELECT numero_controle_pncp FROM notices WHERE numero_controle_pncp IS NOT NULL AND numero_controle_pncp <> ''"

DAY_KEYS = """
SELECT DISTINCT left(data_publicacao_pncp, 10) AS day, numero_controle_pncp FROM notices
WHERE numero_controle_pncp IS NOT NULL AND numero_controle_pncp <> '' AND data_publicacao_pncp IS NOT NULL
"""

TRUNCATE_TEXT = """
SELECT numero_controle_pncp, left(objeto_compra, 70) AS short70, left(objeto_compra, 65) AS short65
FROM notices WHERE objeto_compra IS NOT NULL
"""

ALERTS = """
WITH alerts AS (
  SELECT numero_controle_pncp, objeto_compra, data_encerramento_proposta, valor_total_estimado, modalidade_nome,
    unidade_orgao.municipio_nome AS municipio_nome, unidade_orgao.uf_sigla AS uf_sigla
  FROM notices
  WHERE data_encerramento_proposta >= '2026-03-31T12:00:00' AND data_encerramento_proposta <= '2026-04-07T12:00:00'
)
"""

DEADLINE_ALERTS = ALERTS + "SELECT * FROM alerts"
ALERT_COUNT = ALERTS + "SELECT count(*) AS total_alertas FROM alerts"
DEADLINE_ORDER = ALERTS + """
SELECT *, CAST(row_number() OVER (ORDER BY data_encerramento_proposta, numero_controle_pncp NULLS FIRST) AS INTEGER) AS alert_rank
FROM alerts
"""
DISPLAY_DEFAULTS = ALERTS + """
SELECT numero_controle_pncp, coalesce(nullif(objeto_compra, ''), 'N/A') AS objeto_display,
  coalesce(valor_total_estimado, 0.0) AS valor_display, coalesce(uf_sigla, '??') AS uf_display,
  coalesce(data_encerramento_proposta, 'N/A') AS deadline_display
FROM alerts
"""
ALERTS_BY_STATE = ALERTS + """
SELECT uf_sigla, count(*) AS alerts, sum(valor_total_estimado) AS estimated_total FROM alerts GROUP BY uf_sigla
"""


def _day_flags(today: str, yesterday: str) -> str:
    return f"""
WITH flags AS (
  SELECT numero_controle_pncp,
    bool_or(starts_with(data_publicacao_pncp, '{today}')) AS t,
    bool_or(starts_with(data_publicacao_pncp, '{yesterday}')) AS y
  FROM notices WHERE numero_controle_pncp IS NOT NULL AND numero_controle_pncp <> ''
    AND (starts_with(data_publicacao_pncp, '{today}') OR starts_with(data_publicacao_pncp, '{yesterday}'))
  GROUP BY numero_controle_pncp
)
"""


DAY_COMPARISON = _day_flags("2026-03-31", "2026-03-30") + _COUNTS

NEW_NOTICE_DETAILS = _day_flags("2026-03-31", "2026-03-30") + """
SELECT n.numero_controle_pncp, n.objeto_compra, n.data_encerramento_proposta, n.valor_total_estimado,
  n.modalidade_nome, n.unidade_orgao.uf_sigla AS uf_sigla
FROM notices n JOIN flags f ON n.numero_controle_pncp = f.numero_controle_pncp
WHERE f.t AND NOT f.y AND starts_with(n.data_publicacao_pncp, '2026-03-31')
"""

NEW_SAMPLE = "WITH d AS (" + NEW_NOTICE_DETAILS + """)
SELECT *, CAST(row_number() OVER (ORDER BY numero_controle_pncp) AS INTEGER) AS sample_rank
FROM d ORDER BY numero_controle_pncp LIMIT 10
"""

# ---- classification ---------------------------------------------------------

PENDING_ROWS = "SELECT numero_controle_pncp, objeto_compra FROM notices WHERE segmento_mei IS NULL AND objeto_compra IS NOT NULL"

PENDING_BATCH = f"""
SELECT *, CAST(row_number() OVER (ORDER BY numero_controle_pncp NULLS FIRST) AS INTEGER) AS batch_rank
FROM ({PENDING_ROWS}) ORDER BY numero_controle_pncp NULLS FIRST LIMIT 50
"""

_RESOLVE = """CASE
    WHEN contains(lower(reply), lower('Alimentação e Bebidas')) THEN 'Alimentação e Bebidas'
    WHEN contains(lower(reply), lower('Construção Civil e Reformas')) THEN 'Construção Civil e Reformas'
    WHEN contains(lower(reply), lower('Tecnologia da Informação e Comunicação')) THEN 'Tecnologia da Informação e Comunicação'
    WHEN contains(lower(reply), lower('Limpeza e Conservação')) THEN 'Limpeza e Conservação'
    WHEN contains(lower(reply), lower('Manutenção e Reparos')) THEN 'Manutenção e Reparos'
    WHEN contains(lower(reply), lower('Transporte e Logística')) THEN 'Transporte e Logística'
    WHEN contains(lower(reply), lower('Educação e Treinamento')) THEN 'Educação e Treinamento'
    WHEN contains(lower(reply), lower('Saúde e Bem-estar')) THEN 'Saúde e Bem-estar'
    WHEN contains(lower(reply), lower('Comércio em Geral')) THEN 'Comércio em Geral'
    WHEN contains(lower(reply), lower('Artesanato e Manufatura')) THEN 'Artesanato e Manufatura'
    WHEN contains(lower(reply), lower('Serviços Administrativos')) THEN 'Serviços Administrativos'
    ELSE 'Outros' END"""

RESOLVE_LABEL = f"SELECT call_id, {_RESOLVE} AS segmento_mei FROM model_replies WHERE error IS NULL AND reply IS NOT NULL"

ENRICH_ERRORS = "SELECT call_id, numero_controle_pncp, called_at, error FROM model_replies WHERE error IS NOT NULL"

CLASSIFY = f"""
WITH p AS ({PENDING_ROWS}),
first_call AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY called_at, call_id) AS rn
                 FROM model_replies) WHERE rn = 1
),
outcomes AS (
  SELECT p.numero_controle_pncp,
    CASE WHEN c.error IS NULL AND c.reply IS NOT NULL THEN {_RESOLVE.replace('reply', 'c.reply')} END AS segmento_mei,
    CASE WHEN c.error IS NULL AND c.reply IS NOT NULL THEN 'labelled' ELSE 'error' END AS outcome
  FROM p LEFT JOIN first_call c ON p.numero_controle_pncp IS NOT DISTINCT FROM c.numero_controle_pncp
)
"""

CLASSIFY_SEGMENTS = CLASSIFY + "SELECT * FROM outcomes"
CLASSIFY_COUNTS = CLASSIFY + """
SELECT count(*) AS total_processados, count(*) FILTER (WHERE outcome = 'labelled') AS categorizados,
  count(*) FILTER (WHERE outcome = 'error') AS erros FROM outcomes
"""
LABEL_PATCH = CLASSIFY + f"""
SELECT n.* EXCLUDE (segmento_mei), CASE WHEN o.outcome = 'labelled' THEN o.segmento_mei ELSE n.segmento_mei END AS segmento_mei
FROM notices n LEFT JOIN outcomes o ON n.numero_controle_pncp IS NOT DISTINCT FROM o.numero_controle_pncp
"""

CLASSIFY_UNTIL_DONE = f"""
WITH p AS ({PENDING_ROWS}),
calls AS (
  SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY called_at, call_id) AS r,
    (error IS NULL AND reply IS NOT NULL) AS ok
  FROM model_replies
),
first_ok AS (SELECT numero_controle_pncp, min(r) AS r FROM calls WHERE ok GROUP BY 1),
n_calls AS (SELECT numero_controle_pncp, count(*) AS n FROM calls GROUP BY 1)
SELECT p.numero_controle_pncp,
  CASE WHEN f.r IS NOT NULL THEN {_RESOLVE.replace('reply', 'c.reply')} END AS segmento_mei,
  CAST(coalesce(f.r, n.n, 0) AS BIGINT) AS calls_used, f.r IS NOT NULL AS settled
FROM p
LEFT JOIN first_ok f ON p.numero_controle_pncp IS NOT DISTINCT FROM f.numero_controle_pncp
LEFT JOIN calls c ON c.numero_controle_pncp IS NOT DISTINCT FROM f.numero_controle_pncp AND c.r = f.r
LEFT JOIN n_calls n ON p.numero_controle_pncp IS NOT DISTINCT FROM n.numero_controle_pncp
"""

STUCK_PENDING = f"""
WITH p AS ({PENDING_ROWS}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY called_at DESC, call_id DESC) AS rn
  FROM model_replies
),
k AS (
  SELECT numero_controle_pncp, count(*) AS calls,
    count(*) FILTER (WHERE error IS NULL AND reply IS NOT NULL) AS oks,
    any_value(error) FILTER (WHERE rn = 1) AS last_error
  FROM r GROUP BY 1
)
SELECT p.numero_controle_pncp, k.calls, k.last_error
FROM p JOIN k ON p.numero_controle_pncp IS NOT DISTINCT FROM k.numero_controle_pncp WHERE k.oks = 0
"""

REPLY_QUALITY = f"""
SELECT model_name, count(*) AS calls,
  count(*) FILTER (WHERE error IS NOT NULL OR reply IS NULL) AS failed,
  count(*) FILTER (WHERE error IS NULL AND reply IS NOT NULL AND {_RESOLVE} = 'Outros') AS resolved_outros,
  count(DISTINCT coalesce(numero_controle_pncp, chr(0) || 'null')) AS distinct_keys
FROM model_replies GROUP BY model_name
"""

SEGMENT_SUMMARY = """
SELECT segmento_mei, count(*) AS notices, count(valor_total_estimado) AS with_estimate,
  sum(valor_total_estimado) AS estimated_total FROM notices GROUP BY segmento_mei
"""

AGENCY_ACTIVITY = """
SELECT orgao_entidade.cnpj AS cnpj, count(*) AS notices, sum(valor_total_estimado) AS estimated_total,
  min(left(data_publicacao_pncp, 10)) AS first_day, max(left(data_publicacao_pncp, 10)) AS last_day,
  count(DISTINCT unidade_orgao.uf_sigla) AS states
FROM notices GROUP BY orgao_entidade.cnpj
"""

ALL = {
    "paged_scan": PAGED_SCAN,
    "run_health": RUN_HEALTH,
    "page_records": PAGE_RECORDS,
    "source_window": SOURCE_WINDOW,
    "concat_pages": CONCAT_PAGES,
    "normalize_records": NORMALIZE_RECORDS,
    "nested_rebuild": NESTED_REBUILD,
    "clean_text": CLEAN_TEXT,
    "null_key_collapse": NULL_KEY_COLLAPSE,
    "last_write_wins": LAST_WRITE_WINS,
    "merge_match": MERGE_MATCH,
    "ingest_run": INGEST_RUN,
    "ingest_dry_run": INGEST_DRY_RUN,
    "ingest_counts": INGEST_COUNTS,
    "backfill_ingest": BACKFILL_INGEST,
    "upsert_notices": UPSERT_NOTICES,
    "snapshot_as_of": SNAPSHOT_AS_OF,
    "comparison_counts": COMPARISON_COUNTS,
    "keys_added": KEYS_ADDED,
    "keys_removed": KEYS_REMOVED,
    "late_arrivals": LATE_ARRIVALS,
    "notice_table_scan": NOTICE_TABLE_SCAN,
    "key_violations": KEY_VIOLATIONS,
    "nested_project": NESTED_PROJECT,
    "deadline_window": DEADLINE_WINDOW,
    "published_on_day": PUBLISHED_ON_DAY,
    "valid_keys": VALID_KEYS,
    "day_keys": DAY_KEYS,
    "truncate_text": TRUNCATE_TEXT,
    "deadline_alerts": DEADLINE_ALERTS,
    "alert_count": ALERT_COUNT,
    "deadline_order": DEADLINE_ORDER,
    "display_defaults": DISPLAY_DEFAULTS,
    "alerts_by_state": ALERTS_BY_STATE,
    "day_comparison": DAY_COMPARISON,
    "new_notice_details": NEW_NOTICE_DETAILS,
    "new_sample": NEW_SAMPLE,
    "pending_rows": PENDING_ROWS,
    "pending_batch": PENDING_BATCH,
    "resolve_label": RESOLVE_LABEL,
    "enrich_errors": ENRICH_ERRORS,
    "classify_segments": CLASSIFY_SEGMENTS,
    "classify_counts": CLASSIFY_COUNTS,
    "label_patch": LABEL_PATCH,
    "classify_until_done": CLASSIFY_UNTIL_DONE,
    "stuck_pending": STUCK_PENDING,
    "reply_quality": REPLY_QUALITY,
    "segment_summary": SEGMENT_SUMMARY,
    "agency_activity": AGENCY_ACTIVITY,
}

# ---- streaming: final results equal the batch definitions ---------------------

STREAMING_ALERTS = FEED_PRELUDE + ", merged AS (" + _merged("lww") + """)
SELECT numero_controle_pncp, objeto_compra, data_encerramento_proposta, valor_total_estimado, modalidade_nome,
  unidade_orgao.municipio_nome AS municipio_nome, unidade_orgao.uf_sigla AS uf_sigla
FROM merged
WHERE data_encerramento_proposta >= '2026-04-24T12:00:00' AND data_encerramento_proposta <= '2026-05-01T12:00:00'
"""

STREAMING_DAY_COUNTS = FEED_PRELUDE + """
SELECT left(data_publicacao_pncp, 10) AS day, count(DISTINCT numero_controle_pncp) AS notices
FROM norm WHERE numero_controle_pncp IS NOT NULL AND data_publicacao_pncp IS NOT NULL GROUP BY 1
"""

STREAMING_FIRST_SEEN = FEED_PRELUDE + """
, per_run AS (
  SELECT numero_controle_pncp, run_id, min(fetched_at) AS first_at FROM norm
  WHERE numero_controle_pncp IS NOT NULL GROUP BY 1, 2
)
SELECT numero_controle_pncp, min(run_id) AS first_run_id, arg_min(first_at, run_id) AS first_fetched_at,
  count(*) AS runs
FROM per_run GROUP BY 1
"""

STREAMING_LABEL_PATCH = f"""
WITH ok AS (
  SELECT numero_controle_pncp, {_RESOLVE} AS label,
    row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY called_at, call_id) AS rn
  FROM model_replies WHERE error IS NULL AND reply IS NOT NULL
)
SELECT n.* EXCLUDE (segmento_mei),
  CASE WHEN n.segmento_mei IS NULL AND n.objeto_compra IS NOT NULL AND o.label IS NOT NULL THEN o.label
       ELSE n.segmento_mei END AS segmento_mei
FROM notices n LEFT JOIN (SELECT * FROM ok WHERE rn = 1) o
  ON n.numero_controle_pncp IS NOT DISTINCT FROM o.numero_controle_pncp
"""

ALL.update({
    "incremental_ingest": INGEST_RUN,
    "resume_ingest": INGEST_RUN,
    "streaming_alerts": STREAMING_ALERTS,
    "streaming_day_counts": STREAMING_DAY_COUNTS,
    "streaming_first_seen": STREAMING_FIRST_SEEN,
    "streaming_label_patch": STREAMING_LABEL_PATCH,
})

# Typed raw paths and the DuckDB JSON types each accepts.
_TYPED = [
    ("anoCompra", "long"), ("sequencialCompra", "long"), ("valorTotalEstimado", "money"),
    ("valorTotalHomologado", "money"), ("modalidadeId", "long"), ("modoDisputaId", "long"),
    ("situacaoCompraId", "long"), ("tipoInstrumentoConvocatorioCodigo", "long"), ("srp", "bool"),
    ("amparoLegal.codigo", "long"),
]
_OK_TYPES = {"long": "('BIGINT', 'UBIGINT')", "money": "('BIGINT', 'UBIGINT', 'DOUBLE')", "bool": "('BOOLEAN')"}

QUARANTINE_RECORDS = FEED_PRELUDE + ", checks AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT run_id, page, pos, '{path}' AS field, json_type(rec, '$.{path}') AS t,"
    f" CAST(json_extract(rec, '$.{path}') AS VARCHAR) AS raw_value,"
    f" json_type(rec, '$.{path}') IN {_OK_TYPES[kind]} AS ok FROM records"
    for path, kind in _TYPED
) + """
)
SELECT run_id, page, pos, field, raw_value FROM checks WHERE t IS NOT NULL AND t <> 'NULL' AND NOT ok
"""

ALL["quarantine_records"] = QUARANTINE_RECORDS

# ---- digests ---------------------------------------------------------------

_MONEY = "'R$ ' || format('{:,.2f}', coalesce(valor_total_estimado, 0.0))"

FORMAT_MONEY = f"SELECT numero_controle_pncp, {_MONEY} AS valor_text FROM notices"

_ALERT_LINE = (
    "'[' || coalesce(uf_sigla, '??') || '] ' || left(coalesce(nullif(objeto_compra, ''), 'N/A'), 70)"
    " || ' | Encerra: ' || coalesce(data_encerramento_proposta, 'N/A') || ' | Valor est.: ' || " + _MONEY
)

REPORT_LINES = ALERTS + f"SELECT numero_controle_pncp, {_ALERT_LINE} AS line FROM alerts"

ALERT_DIGEST = ALERTS + f"""
SELECT CAST(row_number() OVER (ORDER BY data_encerramento_proposta, numero_controle_pncp NULLS FIRST) AS INTEGER) AS alert_rank,
  {_ALERT_LINE} AS line, (SELECT count(*) FROM alerts) AS total_alertas
FROM alerts
"""

NEW_NOTICE_DIGEST = "WITH s AS (" + NEW_SAMPLE + f""")
SELECT sample_rank, '[' || coalesce(uf_sigla, '??') || '] ' || left(coalesce(nullif(objeto_compra, ''), 'N/A'), 65)
  || ' | ' || {_MONEY} AS line
FROM s
"""

# ---- feed history ----------------------------------------------------------

_STATE = "struct_pack(" + ", ".join(f"{c} := {c}" for c in INGESTED.split(", ")) + ")"

NOTICE_VERSIONS = FEED_PRELUDE + f"""
, seq AS (
  SELECT *, {_STATE} AS state,
    lag({_STATE}) OVER (PARTITION BY numero_controle_pncp ORDER BY run_id, page, pos) AS prev,
    row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY run_id, page, pos) AS rn
  FROM norm
), numbered AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM state THEN 1 ELSE 0 END)
    OVER (PARTITION BY numero_controle_pncp ORDER BY run_id, page, pos ROWS UNBOUNDED PRECEDING) AS version
  FROM seq
)
SELECT numero_controle_pncp, CAST(version AS INTEGER) AS version, min(run_id) AS first_run_id,
  max(run_id) AS last_run_id, count(*) AS arrivals, any_value(valor_total_estimado) AS valor_total_estimado,
  any_value(situacao_compra_id) AS situacao_compra_id, any_value(data_encerramento_proposta) AS data_encerramento_proposta
FROM numbered GROUP BY numero_controle_pncp, version
"""

FEED_REDUNDANCY = FEED_PRELUDE + f"""
, seq AS (
  SELECT *, {_STATE} AS state,
    lag({_STATE}) OVER (PARTITION BY numero_controle_pncp ORDER BY run_id, page, pos) AS prev,
    row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY run_id, page, pos) AS rn
  FROM norm
), stored AS (
  SELECT numero_controle_pncp AS sk, {_STATE} AS sstate FROM notices
), kinds AS (
  SELECT q.run_id,
    CASE WHEN q.rn = 1 AND s.sk IS NULL AND NOT (q.numero_controle_pncp IS NULL AND s.sstate IS NOT NULL) THEN 'new'
         WHEN (CASE WHEN q.rn = 1 THEN s.sstate ELSE q.prev END) IS NOT DISTINCT FROM q.state THEN 'same'
         ELSE 'revised' END AS kind
  FROM seq q LEFT JOIN stored s ON q.numero_controle_pncp IS NOT DISTINCT FROM s.sk
)
SELECT run_id, count(*) AS records, count(*) FILTER (WHERE kind = 'new') AS new,
  count(*) FILTER (WHERE kind = 'same') AS same, count(*) FILTER (WHERE kind = 'revised') AS revised
FROM kinds GROUP BY run_id
"""

ALL.update({
    "format_money": FORMAT_MONEY,
    "report_lines": REPORT_LINES,
    "alert_digest": ALERT_DIGEST,
    "new_notice_digest": NEW_NOTICE_DIGEST,
    "notice_versions": NOTICE_VERSIONS,
    "feed_redundancy": FEED_REDUNDANCY,
})

# ---- the daily run -----------------------------------------------------------

DAILY_SUMMARY = FEED_PRELUDE + _lww_of("""
  SELECT DISTINCT run_id FROM counted
  WHERE modality_code = 1 AND window_start = '20260423' AND window_end = '20260424'
""") + ", merged AS (" + _merged("lww_sub") + f"""),
batch AS (SELECT * FROM norm WHERE run_id IN (SELECT run_id FROM chosen)),
alerts AS (
  SELECT * FROM merged
  WHERE data_encerramento_proposta >= '2026-04-24T12:00:00' AND data_encerramento_proposta <= '2026-05-01T12:00:00'
),
flags AS (
  SELECT numero_controle_pncp,
    bool_or(starts_with(data_publicacao_pncp, '2026-04-24')) AS t,
    bool_or(starts_with(data_publicacao_pncp, '2026-04-23')) AS y
  FROM merged WHERE numero_controle_pncp IS NOT NULL AND numero_controle_pncp <> ''
    AND (starts_with(data_publicacao_pncp, '2026-04-24') OR starts_with(data_publicacao_pncp, '2026-04-23'))
  GROUP BY numero_controle_pncp
),
pending AS (
  SELECT numero_controle_pncp FROM merged WHERE segmento_mei IS NULL AND objeto_compra IS NOT NULL
  ORDER BY numero_controle_pncp NULLS FIRST LIMIT 50
),
first_call AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY called_at, call_id) AS rn
                 FROM model_replies) WHERE rn = 1
),
outcomes AS (
  SELECT CASE WHEN c.error IS NULL AND c.reply IS NOT NULL THEN 'labelled' ELSE 'error' END AS outcome
  FROM pending p LEFT JOIN first_call c ON p.numero_controle_pncp IS NOT DISTINCT FROM c.numero_controle_pncp
)
SELECT '20260423' AS period_start, '20260424' AS period_end,
  (SELECT count(*) FROM batch) AS raw_records_count,
  (SELECT count(*) FROM batch) AS transformed_records_count,
  (SELECT count(*) FROM batch) AS processed_records_count,
  (SELECT count(*) FROM alerts) AS total_alertas,
  (SELECT count(*) FILTER (WHERE y) FROM flags) AS total_ontem,
  (SELECT count(*) FILTER (WHERE t) FROM flags) AS total_hoje,
  (SELECT count(*) FILTER (WHERE t AND NOT y) FROM flags) AS novas_oportunidades,
  (SELECT count(*) FILTER (WHERE y AND NOT t) FROM flags) AS encerradas,
  (SELECT count(*) FROM outcomes) AS total_processados,
  (SELECT count(*) FILTER (WHERE outcome = 'labelled') FROM outcomes) AS categorizados,
  (SELECT count(*) FILTER (WHERE outcome = 'error') FROM outcomes) AS erros
"""

ALL["daily_summary"] = DAILY_SUMMARY

FIELD_CHANGES = FEED_PRELUDE + """
, pairs AS (
  SELECT b.numero_controle_pncp AS k, s AS o, b AS n
  FROM notices s JOIN lww b ON s.numero_controle_pncp IS NOT DISTINCT FROM b.numero_controle_pncp
), cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT k, '{c}' AS field, o.{c} IS DISTINCT FROM n.{c} AS changed,"
    f" CAST(to_json(o.{c}) AS VARCHAR) AS old_value, CAST(to_json(n.{c}) AS VARCHAR) AS new_value FROM pairs"
    for c in INGESTED.split(", ")
) + """
)
SELECT k AS numero_controle_pncp, field, CASE WHEN old_value = 'null' THEN NULL ELSE old_value END AS old_value,
  CASE WHEN new_value = 'null' THEN NULL ELSE new_value END AS new_value
FROM cells WHERE changed
"""

ALL["field_changes"] = FIELD_CHANGES

FEED_COVERAGE = FEED_PRELUDE + """
, runs AS (
  SELECT s.run_id, any_value(s.modality_code) AS modality_code, any_value(s.window_end) AS window_end,
    any_value(v.accepted) AS accepted, any_value(v.scope_records) AS records
  FROM scoped s JOIN verdict v USING (run_id) GROUP BY s.run_id
)
SELECT modality_code, window_end, count(*) AS runs, count(*) FILTER (WHERE accepted) AS accepted_runs,
  bool_or(accepted) AS covered, CAST(coalesce(sum(records) FILTER (WHERE accepted), 0) AS BIGINT) AS records
FROM runs GROUP BY modality_code, window_end
"""

ALL["feed_coverage"] = FEED_COVERAGE

# ---- withdrawn notices, deadline load, live load -----------------------------

_REAL_DAY = "CASE WHEN regexp_full_match(left({0}, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(left({0}, 10) AS DATE) END"

AGENCY_DEADLINE_LOAD = f"""
SELECT orgao_entidade.cnpj AS cnpj, {_REAL_DAY.format("data_encerramento_proposta")} AS day,
  count(*) AS notices, sum(valor_total_estimado) AS estimated_total
FROM notices GROUP BY ALL
"""

WITHDRAWN_NOTICES = FEED_PRELUDE + f"""
, runs AS (
  SELECT run_id, modality_code, CAST(fetched_at AS DATE) AS fetched,
    CAST(strptime(window_start, '%Y%m%d') AS DATE) AS ws, CAST(strptime(window_end, '%Y%m%d') AS DATE) AS we
  FROM acc_pages WHERE page = 1
), last AS (
  SELECT numero_controle_pncp, max(fetched) AS last_delivered FROM norm JOIN runs USING (run_id) GROUP BY 1
)
SELECT numero_controle_pncp, {_REAL_DAY.format("data_publicacao_pncp")} AS day, any_value(last_delivered) AS last_delivered,
  min(fetched) AS missing_since
FROM lww JOIN last USING (numero_controle_pncp)
JOIN runs ON runs.modality_code = modalidade_id AND {_REAL_DAY.format("data_publicacao_pncp")} BETWEEN ws AND we AND fetched > last_delivered
GROUP BY ALL
"""

COMPARABLE_AWARDS = r"""
WITH worded AS (
  SELECT *, list_distinct(regexp_extract_all(lower(nfc_normalize(objeto_compra)), '[\p{L}\p{Nd}]+')) AS words FROM notices
), met AS (
  SELECT a.numero_controle_pncp AS k, b.valor_total_homologado AS awarded,
    CASE WHEN b.valor_total_estimado > 0 THEN b.valor_total_homologado / b.valor_total_estimado END AS ratio
  FROM worded a JOIN worded b ON a.numero_controle_pncp IS DISTINCT FROM b.numero_controle_pncp
    AND b.valor_total_homologado IS NOT NULL AND len(a.words) > 0 AND len(b.words) > 0
    AND a.data_encerramento_proposta BETWEEN '2026-03-31T12:00:00' AND '2026-04-07T12:00:00'
    AND 10 * len(list_intersect(a.words, b.words)) >= 7 * len(list_distinct(a.words || b.words))
), found AS (
  SELECT k, count(*) AS n, median(awarded) AS median_awarded, median(ratio) AS median_ratio FROM met GROUP BY k
)
SELECT numero_controle_pncp, coalesce(n, 0) AS comparables, median_awarded, median_ratio
FROM notices LEFT JOIN found ON k IS NOT DISTINCT FROM numero_controle_pncp
WHERE data_encerramento_proposta BETWEEN '2026-03-31T12:00:00' AND '2026-04-07T12:00:00'
"""

OPEN_OPPORTUNITIES = f"""
WITH calls AS (
  SELECT numero_controle_pncp AS k, arg_min({_RESOLVE}, (called_at, call_id)) AS label
  FROM model_replies WHERE error IS NULL AND reply IS NOT NULL GROUP BY 1
)
SELECT numero_controle_pncp, coalesce(segmento_mei, CASE WHEN objeto_compra IS NOT NULL THEN label END) AS segmento_mei, objeto_compra,
  data_encerramento_proposta, valor_total_estimado, modalidade_nome, unidade_orgao.municipio_nome AS municipio_nome,
  unidade_orgao.uf_sigla AS uf_sigla
FROM ({INGEST_RUN}) t LEFT JOIN calls ON k IS NOT DISTINCT FROM numero_controle_pncp
WHERE data_encerramento_proposta >= '2026-04-24T12:00:00'
"""

ALL.update({
    "agency_deadline_load": AGENCY_DEADLINE_LOAD,
    "withdrawn_notices": WITHDRAWN_NOTICES,
    "land_and_ingest": INGEST_RUN,
    "comparable_awards": COMPARABLE_AWARDS,
    "open_opportunities": OPEN_OPPORTUNITIES,
})
