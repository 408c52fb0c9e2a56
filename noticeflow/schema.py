"""Declared schemas of the feed, the stored notice table and the model replies.

Schemas are declared, never inferred: inference would change with whichever
optional fields a batch happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "numero_controle_pncp"
LABEL = "segmento_mei"

# The 12 business segments for sole traders, in priority order. Order decides
# ties when a reply names more than one; "Outros" is also the fallback.
TAXONOMY = [
    "Alimentação e Bebidas",
    "Construção Civil e Reformas",
    "Tecnologia da Informação e Comunicação",
    "Limpeza e Conservação",
    "Manutenção e Reparos",
    "Transporte e Logística",
    "Educação e Treinamento",
    "Saúde e Bem-estar",
    "Comércio em Geral",
    "Artesanato e Manufatura",
    "Serviços Administrativos",
    "Outros",
]
FALLBACK_LABEL = "Outros"

# Top-level fields of a feed record: (stored column, raw field, kind).
#   text  - stringified, outer white space stripped, empty made null
#   long  - JSON integer, anything else null
#   money - JSON number as double, anything else null
#   bool  - JSON boolean, anything else null
#   raw   - passed through as received text (the six timestamps)
TOP_FIELDS = [
    (KEY, "numeroControlePNCP", "text"),
    ("ano_compra", "anoCompra", "long"),
    ("sequencial_compra", "sequencialCompra", "long"),
    ("numero_compra", "numeroCompra", "text"),
    ("processo", "processo", "text"),
    ("objeto_compra", "objetoCompra", "text"),
    ("valor_total_estimado", "valorTotalEstimado", "money"),
    ("valor_total_homologado", "valorTotalHomologado", "money"),
    ("modalidade_id", "modalidadeId", "long"),
    ("modalidade_nome", "modalidadeNome", "text"),
    ("modo_disputa_id", "modoDisputaId", "long"),
    ("modo_disputa_nome", "modoDisputaNome", "text"),
    ("situacao_compra_id", "situacaoCompraId", "long"),
    ("situacao_compra_nome", "situacaoCompraNome", "text"),
    ("tipo_instrumento_codigo", "tipoInstrumentoConvocatorioCodigo", "long"),
    ("tipo_instrumento_nome", "tipoInstrumentoConvocatorioNome", "text"),
    ("data_inclusao", "dataInclusao", "raw"),
    ("data_publicacao_pncp", "dataPublicacaoPncp", "raw"),
    ("data_atualizacao", "dataAtualizacao", "raw"),
    ("data_atualizacao_global", "dataAtualizacaoGlobal", "raw"),
    ("data_abertura_proposta", "dataAberturaProposta", "raw"),
    ("data_encerramento_proposta", "dataEncerramentoProposta", "raw"),
    ("link_sistema_origem", "linkSistemaOrigem", "text"),
    ("link_processo_eletronico", "linkProcessoEletronico", "text"),
    ("informacao_complementar", "informacaoComplementar", "text"),
    ("justificativa_presencial", "justificativaPresencial", "text"),
    ("usuario_nome", "usuarioNome", "text"),
    ("srp", "srp", "bool"),
]

# Nested objects: (stored struct, raw object, [(stored leaf, raw leaf, kind)]).
NESTED_FIELDS = [
    ("orgao_entidade", "orgaoEntidade", [
        ("cnpj", "cnpj", "text"),
        ("razao_social", "razaoSocial", "text"),
        ("poder_id", "poderId", "text"),
        ("esfera_id", "esferaId", "text"),
    ]),
    ("unidade_orgao", "unidadeOrgao", [
        ("uf_nome", "ufNome", "text"),
        ("uf_sigla", "ufSigla", "text"),
        ("codigo_unidade", "codigoUnidade", "text"),
        ("municipio_nome", "municipioNome", "text"),
        ("nome_unidade", "nomeUnidade", "text"),
        ("codigo_ibge", "codigoIbge", "text"),
    ]),
    ("amparo_legal", "amparoLegal", [
        ("codigo", "codigo", "long"),
        ("nome", "nome", "text"),
        ("descricao", "descricao", "text"),
    ]),
]

_KIND_TYPE = {
    "text": T.StringType(),
    "raw": T.StringType(),
    "long": T.LongType(),
    "money": T.DoubleType(),
    "bool": T.BooleanType(),
}

# Raw record as the feed sends it (camelCase). Typed fields keep only values
# of their JSON type; a value of another type parses as null.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(raw, _KIND_TYPE[kind]) for _, raw, kind in TOP_FIELDS]
    + [
        T.StructField(raw, T.StructType([T.StructField(r, _KIND_TYPE[k]) for _, r, k in leaves]))
        for _, raw, leaves in NESTED_FIELDS
    ]
)

NESTED_TYPES = {
    stored: T.StructType([T.StructField(s, _KIND_TYPE[k]) for s, _, k in leaves])
    for stored, _, leaves in NESTED_FIELDS
}

# The 31 columns an ingest writes, in stored order.
INGESTED_COLUMNS = [s for s, _, _ in TOP_FIELDS] + [s for s, _, _ in NESTED_FIELDS]

NOTICE_SCHEMA = T.StructType(
    [T.StructField(s, _KIND_TYPE[k]) for s, _, k in TOP_FIELDS]
    + [T.StructField(s, NESTED_TYPES[s]) for s, _, _ in NESTED_FIELDS]
    + [T.StructField(LABEL, T.StringType())]
)
NOTICE_COLUMNS = [f.name for f in NOTICE_SCHEMA.fields]

# One landed page of the feed.
PAGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("modality_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The page envelope: records stay JSON text and are parsed one by one, so a
# bad value in one record never spoils the page. _bad collects bodies that are
# not a JSON object.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("paginasRestantes", T.LongType()),
    T.StructField("_bad", T.StringType()),
])

# One recorded call to the text model.
REPLY_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField(KEY, T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Typed fields whose JSON type is checked: dotted raw path and expected kind.
TYPED_RAW_PATHS = [(raw, kind) for _, raw, kind in TOP_FIELDS if kind in ("long", "money", "bool")] + [
    (f"{parent}.{r}", k) for _, parent, leaves in NESTED_FIELDS for _, r, k in leaves if k == "long"
]

ALERT_COLUMNS = [
    KEY,
    "objeto_compra",
    "data_encerramento_proposta",
    "valor_total_estimado",
    "modalidade_nome",
    "municipio_nome",
    "uf_sigla",
]
