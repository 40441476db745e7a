"""The results of the audit jobs stated in SQL (DuckDB dialect).

Each constant states, over tables registered as views under their store
names (``nfe_itens``, ``nfe_cabecalho``, ...), what the job of the same name
returns.  The tests run both and compare.  Sums use the same exact decimal
form as the jobs; run stamps are the only columns whose values differ.
"""

# Items with recomputed taxes, divergences and flags.
_CHECKED = """
checked AS (
  SELECT i.*,
    round(valor_produto * icms_aliquota / 100 * 100) / 100 AS icms_valor_calculado,
    round(valor_produto * pis_aliquota / 100 * 100) / 100 AS pis_valor_calculado,
    round(valor_produto * cofins_aliquota / 100 * 100) / 100 AS cofins_valor_calculado
  FROM nfe_itens i
),
diverged AS (
  SELECT *,
    round((icms_valor_declarado - icms_valor_calculado) * 100) / 100 AS icms_divergencia,
    round((pis_valor_declarado - pis_valor_calculado) * 100) / 100 AS pis_divergencia,
    round((cofins_valor_declarado - cofins_valor_calculado) * 100) / 100 AS cofins_divergencia
  FROM checked
),
flagged AS (
  SELECT *,
    abs(icms_divergencia) > 0.02 AS flag_icms_inconsistente,
    abs(pis_divergencia) > 0.02 AS flag_pis_inconsistente,
    abs(cofins_divergencia) > 0.02 AS flag_cofins_inconsistente,
    (abs(icms_divergencia) > 0.02) OR (abs(pis_divergencia) > 0.02)
      OR (abs(cofins_divergencia) > 0.02) AS flag_item_inconsistente
  FROM diverged
)"""

_CFOP_CATEGORY = """CASE left(cfop, 1)
      WHEN '1' THEN 'Entrada Estadual' WHEN '2' THEN 'Entrada Interestadual'
      WHEN '3' THEN 'Entrada Exterior' WHEN '5' THEN 'Saída Estadual'
      WHEN '6' THEN 'Saída Interestadual' WHEN '7' THEN 'Saída Exterior'
      ELSE 'CFOP Desconhecido' END"""

_CFOP_DESCRIPTION = """CASE
      WHEN cfop IN ('5101', '6101') THEN 'Venda de Produção Própria'
      WHEN cfop IN ('5102', '6102') THEN 'Venda de Mercadoria Adquirida'
      WHEN cfop IN ('5201', '6201') THEN 'Devolução de Compra'
      WHEN cfop IN ('5202', '6202') THEN 'Devolução de Venda'
      WHEN cfop IN ('5411', '6411') THEN 'Devolução c/ Substituição Tributária'
      WHEN cfop IN ('5910', '6910') THEN 'Remessa para Demonstração'
      WHEN cfop IN ('5949', '6949') THEN 'Outras Saídas'
      ELSE 'Operação não mapeada: ' || cfop END"""

_NCM_CATEGORY = """CASE left(ncm, 2)
      WHEN '84' THEN 'Máquinas e Equipamentos'
      WHEN '85' THEN 'Equipamentos Elétricos/Eletrônicos'
      WHEN '94' THEN 'Móveis e Mobiliário'
      WHEN '48' THEN 'Papel e Papelão'
      WHEN '39' THEN 'Plásticos'
      WHEN '73' THEN 'Obras de Ferro ou Aço'
      WHEN '90' THEN 'Instrumentos de Precisão'
      ELSE 'Outros (NCM ' || left(ncm, 2) || ')' END"""

AUDITED_ROWS = f"""{_CHECKED},
audited AS (
  SELECT f.chave_acesso, f.num_item, f.codigo_produto, f.descricao_produto, f.ncm, f.cfop,
    f.unidade, f.quantidade, f.valor_unitario, f.valor_produto,
    f.icms_aliquota, f.icms_valor_declarado, f.icms_valor_calculado, f.icms_divergencia,
    f.pis_aliquota, f.pis_valor_declarado, f.pis_valor_calculado, f.pis_divergencia,
    f.cofins_aliquota, f.cofins_valor_declarado, f.cofins_valor_calculado, f.cofins_divergencia,
    {_CFOP_CATEGORY} AS cfop_categoria,
    {_CFOP_DESCRIPTION} AS cfop_descricao,
    {_NCM_CATEGORY} AS ncm_categoria,
    h.emit_cnpj, h.emit_nome, h.dest_cnpj, h.dest_nome, h.data_emissao, h.ambiente,
    f.flag_icms_inconsistente, f.flag_pis_inconsistente, f.flag_cofins_inconsistente,
    f.flag_item_inconsistente, h.ambiente = '2' AS flag_nota_homologacao,
    CAST(now() AS TIMESTAMP) AS processado_em
  FROM flagged f LEFT JOIN nfe_cabecalho h ON f.chave_acesso = h.chave_acesso
)"""


def _xsum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE)"


SUMMARY_ROWS = f"""{AUDITED_ROWS},
summary AS (
  SELECT chave_acesso, emit_cnpj, emit_nome, dest_cnpj, dest_nome, data_emissao,
    count(*) AS qtd_itens,
    {_xsum('valor_produto')} AS total_produtos,
    {_xsum('icms_valor_declarado')} AS icms_declarado,
    {_xsum('icms_valor_calculado')} AS icms_calculado,
    {_xsum('icms_divergencia')} AS icms_divergencia_total,
    {_xsum('pis_valor_declarado')} AS pis_declarado,
    {_xsum('pis_valor_calculado')} AS pis_calculado,
    {_xsum('cofins_valor_declarado')} AS cofins_declarado,
    {_xsum('cofins_valor_calculado')} AS cofins_calculado,
    bool_or(flag_icms_inconsistente) AS tem_icms_inconsistente,
    bool_or(flag_pis_inconsistente) AS tem_pis_inconsistente,
    bool_or(flag_cofins_inconsistente) AS tem_cofins_inconsistente,
    bool_or(flag_item_inconsistente) AS nota_tem_inconsistencia,
    bool_or(flag_nota_homologacao) AS nota_homologacao,
    CAST(sum(CAST(flag_item_inconsistente AS BIGINT)) AS BIGINT) AS qtd_itens_inconsistentes,
    round(sum(CAST(flag_item_inconsistente AS BIGINT)) * 100 / count(*) * 10) / 10
      AS pct_itens_inconsistentes,
    CAST(now() AS TIMESTAMP) AS processado_em
  FROM audited
  GROUP BY chave_acesso, emit_cnpj, emit_nome, dest_cnpj, dest_nome, data_emissao
)"""

WALL_MONTH = """CASE WHEN regexp_matches(data_emissao, '^\\d{4}-\\d{2}-\\d{2}')
      THEN strftime(TRY_CAST(left(data_emissao, 10) AS DATE), '%Y-%m') END"""


def _group_sums() -> str:
    return f"""count(*) AS qtd_notas,
    {_xsum('total_produtos')} AS s_goods,
    {_xsum('icms_declarado')} AS s_icms,
    {_xsum('icms_calculado')} AS s_icms_calc,
    {_xsum('pis_declarado')} AS s_pis,
    {_xsum('cofins_declarado')} AS s_cofins,
    CAST(sum(CAST(nota_tem_inconsistencia AS BIGINT)) AS BIGINT) AS flagged"""


def _supplier_sql(where: str) -> str:
    return f"""WITH {SUMMARY_ROWS},
grouped AS (
  SELECT emit_cnpj, emit_nome, {_group_sums()},
    CAST(sum(qtd_itens) AS BIGINT) AS qtd_itens_total
  FROM summary {where}
  GROUP BY emit_cnpj, emit_nome
)
SELECT emit_cnpj, emit_nome, qtd_notas, qtd_itens_total,
  round(s_goods * 100) / 100 AS total_mercadorias,
  round(s_icms * 100) / 100 AS icms_total_declarado,
  round(s_icms_calc * 100) / 100 AS icms_total_calculado,
  round((s_icms - s_icms_calc) * 100) / 100 AS icms_divergencia_total,
  round(s_pis * 100) / 100 AS pis_total,
  round(s_cofins * 100) / 100 AS cofins_total,
  round((s_icms + s_pis + s_cofins) * 100) / 100 AS carga_tributaria_total,
  round((s_icms + s_pis + s_cofins) * 100 / NULLIF(s_goods, 0) * 100) / 100 AS pct_carga_tributaria,
  flagged AS notas_com_inconsistencia,
  round(flagged * 100 / qtd_notas * 10) / 10 AS pct_notas_inconsistentes,
  row_number() OVER (ORDER BY round(s_goods * 100) / 100 DESC NULLS LAST,
    emit_cnpj ASC NULLS LAST, emit_nome ASC NULLS LAST) AS ranking_volume,
  CAST(now() AS TIMESTAMP) AS atualizado_em
FROM grouped"""


def _monthly_sql(where: str, month: str) -> str:
    return f"""WITH {SUMMARY_ROWS},
dated AS (SELECT *, {month} AS ano_mes FROM summary {where}),
grouped AS (
  SELECT ano_mes, {_group_sums()},
    count(DISTINCT emit_cnpj) AS qtd_fornecedores_ativos
  FROM dated GROUP BY ano_mes
)
SELECT ano_mes, qtd_notas, qtd_fornecedores_ativos,
  round(s_goods * 100) / 100 AS total_mercadorias,
  round(s_icms * 100) / 100 AS icms_total,
  round(s_pis * 100) / 100 AS pis_total,
  round(s_cofins * 100) / 100 AS cofins_total,
  round((s_icms + s_pis + s_cofins) * 100) / 100 AS carga_tributaria_total,
  round(s_goods / qtd_notas * 100) / 100 AS ticket_medio,
  flagged AS notas_inconsistentes,
  round(flagged * 100 / qtd_notas * 10) / 10 AS pct_inconsistentes
FROM grouped"""


_PRODUCTION = "WHERE nota_homologacao = false"

# Issue instant in UTC: offset applied, none taken as UTC, a bare date is midnight.
_UTC_MONTH = """CASE WHEN regexp_matches(data_emissao,
      '^\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?$')
    THEN strftime(
      TRY_CAST(left(data_emissao, 10) || ' ' ||
        coalesce(nullif(regexp_extract(data_emissao, 'T(\\d{2}:\\d{2}:\\d{2})', 1), ''), '00:00:00')
        AS TIMESTAMP)
      - to_minutes(CAST(CASE WHEN regexp_matches(data_emissao, '[+-]\\d{2}:\\d{2}$')
          THEN (CASE WHEN substr(data_emissao, -6, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(data_emissao, -5, 2) AS INTEGER) * 60
               + CAST(substr(data_emissao, -2, 2) AS INTEGER))
          ELSE 0 END AS BIGINT)),
      '%Y-%m') END"""

AUDITED_ITEMS = f"WITH {AUDITED_ROWS} SELECT * FROM audited"

TAX_RECOMPUTE = f"""WITH {_CHECKED}
SELECT chave_acesso, num_item, icms_valor_calculado, pis_valor_calculado, cofins_valor_calculado
FROM flagged"""

TAX_DIVERGENCE = f"""WITH {_CHECKED}
SELECT chave_acesso, num_item, icms_divergencia, pis_divergencia, cofins_divergencia FROM flagged"""

INCONSISTENCY_FLAGS = f"""WITH {_CHECKED}
SELECT chave_acesso, num_item, flag_icms_inconsistente, flag_pis_inconsistente,
  flag_cofins_inconsistente, flag_item_inconsistente FROM flagged"""

CFOP_CATEGORY = f"SELECT chave_acesso, num_item, cfop, {_CFOP_CATEGORY} AS cfop_categoria FROM nfe_itens"

CFOP_DESCRIPTION = (
    f"SELECT chave_acesso, num_item, cfop, {_CFOP_DESCRIPTION} AS cfop_descricao FROM nfe_itens"
)

NCM_CATEGORY = f"SELECT chave_acesso, num_item, ncm, {_NCM_CATEGORY} AS ncm_categoria FROM nfe_itens"

TEST_ENVIRONMENT_FLAG = """SELECT chave_acesso, ambiente, ambiente = '2' AS flag_nota_homologacao
FROM nfe_cabecalho"""

ITEM_HEADER_JOIN = """SELECT i.chave_acesso, i.num_item, h.emit_cnpj, h.emit_nome, h.dest_cnpj,
  h.dest_nome, h.data_emissao, h.ambiente
FROM nfe_itens i LEFT JOIN nfe_cabecalho h ON i.chave_acesso = h.chave_acesso"""

PRODUCTION_FILTER = f"""WITH {AUDITED_ROWS}
SELECT chave_acesso, num_item, ambiente FROM audited WHERE flag_nota_homologacao = false"""

BRONZE_SCAN = "SELECT * FROM nfe_cabecalho"

INVOICE_SUMMARY = f"WITH {SUMMARY_ROWS} SELECT * FROM summary"

INVOICE_FLAG_ROLLUP = f"""WITH {SUMMARY_ROWS}
SELECT chave_acesso, tem_icms_inconsistente, tem_pis_inconsistente, tem_cofins_inconsistente,
  nota_tem_inconsistencia, nota_homologacao, qtd_itens_inconsistentes, pct_itens_inconsistentes
FROM summary"""

SUPPLIER_TAX_SUMMARY = _supplier_sql(_PRODUCTION)

SUPPLIER_TAX_SUMMARY_ALL_ENVIRONMENTS = _supplier_sql("")

SUPPLIER_TAX_BURDEN = f"""SELECT emit_cnpj, emit_nome, carga_tributaria_total, pct_carga_tributaria,
  notas_com_inconsistencia, pct_notas_inconsistentes
FROM ({SUPPLIER_TAX_SUMMARY})"""

SUPPLIER_RANK = f"""SELECT emit_cnpj, emit_nome, total_mercadorias, ranking_volume
FROM ({SUPPLIER_TAX_SUMMARY})"""

MONTHLY_TREND = _monthly_sql(_PRODUCTION, WALL_MONTH)

MONTHLY_TREND_ALL_ENVIRONMENTS = _monthly_sql("", WALL_MONTH)

MONTHLY_TREND_UTC = _monthly_sql(_PRODUCTION, _UTC_MONTH)

SUPPLIER_MONTH_SUMMARY = f"""WITH {SUMMARY_ROWS},
dated AS (SELECT *, {WALL_MONTH} AS ano_mes FROM summary {_PRODUCTION}),
grouped AS (SELECT emit_cnpj, ano_mes, {_group_sums()} FROM dated GROUP BY emit_cnpj, ano_mes)
SELECT emit_cnpj, ano_mes, qtd_notas,
  round(s_goods * 100) / 100 AS total_mercadorias,
  round((s_icms + s_pis + s_cofins) * 100) / 100 AS carga_tributaria_total,
  flagged AS notas_inconsistentes
FROM grouped"""

CFOP_PROFILE = f"""WITH {AUDITED_ROWS},
grouped AS (
  SELECT cfop, cfop_categoria, cfop_descricao,
    count(DISTINCT chave_acesso) AS qtd_notas, count(*) AS qtd_itens,
    {_xsum('valor_produto')} AS s_value,
    {_xsum('valor_produto')} / count(valor_produto) AS mean_value,
    {_xsum('icms_valor_declarado')} AS s_icms,
    {_xsum('icms_aliquota')} / count(icms_aliquota) AS mean_rate,
    CAST(sum(CAST(flag_item_inconsistente AS BIGINT)) AS BIGINT) AS itens_inconsistentes
  FROM audited WHERE flag_nota_homologacao = false
  GROUP BY cfop, cfop_categoria, cfop_descricao
)
SELECT cfop, cfop_categoria, cfop_descricao, qtd_notas, qtd_itens,
  round(s_value * 100) / 100 AS valor_total,
  round(mean_value * 100) / 100 AS valor_medio_item,
  round(s_icms * 100) / 100 AS icms_total,
  round(mean_rate * 100) / 100 AS aliquota_icms_media,
  itens_inconsistentes,
  round(s_value * 100 / NULLIF(CAST(sum(CAST(s_value AS DECIMAL(28,6))) OVER () AS DOUBLE), 0)
    * 100) / 100 AS pct_volume_total,
  CAST(now() AS TIMESTAMP) AS atualizado_em
FROM grouped"""

CFOP_VOLUME_SHARE = f"SELECT cfop, pct_volume_total FROM ({CFOP_PROFILE})"

_ALERTS = f"""{AUDITED_ROWS},
alerts AS (
  SELECT *,
    round((abs(icms_divergencia) + abs(pis_divergencia) + abs(cofins_divergencia)) * 100) / 100
      AS divergencia_total_abs,
    CASE WHEN coalesce(abs(icms_divergencia) > 50, false) OR coalesce(abs(pis_divergencia) > 20, false)
           OR coalesce(abs(cofins_divergencia) > 20, false) THEN 'ALTA'
         WHEN coalesce(abs(icms_divergencia) > 10, false) OR coalesce(abs(pis_divergencia) > 5, false)
           OR coalesce(abs(cofins_divergencia) > 5, false) THEN 'MÉDIA'
         ELSE 'BAIXA' END AS severidade
  FROM audited
  WHERE flag_item_inconsistente = true AND flag_nota_homologacao = false
)"""

ALERT_CANDIDATES = f"""WITH {_ALERTS}
SELECT chave_acesso, num_item, flag_icms_inconsistente, icms_divergencia,
  flag_pis_inconsistente, pis_divergencia, flag_cofins_inconsistente, cofins_divergencia
FROM alerts"""

ALERT_TOTAL_DIVERGENCE = f"WITH {_ALERTS} SELECT chave_acesso, num_item, divergencia_total_abs FROM alerts"

ALERT_SEVERITY = f"WITH {_ALERTS} SELECT chave_acesso, num_item, severidade FROM alerts"

SEVERITY_COUNTS = f"""WITH {_ALERTS}
SELECT severidade, count(*) AS qtd FROM alerts GROUP BY severidade
ORDER BY CASE severidade WHEN 'ALTA' THEN 0 WHEN 'MÉDIA' THEN 1 ELSE 2 END"""

ALERT_MESSAGE = f"""WITH {_ALERTS},
texts AS (
  SELECT chave_acesso, num_item,
    CASE WHEN flag_icms_inconsistente THEN 'ICMS: declarado R$' ||
      regexp_replace(CAST(CAST(icms_valor_declarado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' vs calculado R$' ||
      regexp_replace(CAST(CAST(icms_valor_calculado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' (dif: R$' ||
      regexp_replace(CAST(CAST(icms_divergencia AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ')' END AS p1,
    CASE WHEN flag_pis_inconsistente THEN 'PIS: declarado R$' ||
      regexp_replace(CAST(CAST(pis_valor_declarado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' vs calculado R$' ||
      regexp_replace(CAST(CAST(pis_valor_calculado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' (dif: R$' ||
      regexp_replace(CAST(CAST(pis_divergencia AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ')' END AS p2,
    CASE WHEN flag_cofins_inconsistente THEN 'COFINS: declarado R$' ||
      regexp_replace(CAST(CAST(cofins_valor_declarado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' vs calculado R$' ||
      regexp_replace(CAST(CAST(cofins_valor_calculado AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ' (dif: R$' ||
      regexp_replace(CAST(CAST(cofins_divergencia AS DECIMAL(20,2)) AS VARCHAR), '(\\.\\d)0$', '\\1')
      || ')' END AS p3
  FROM alerts
)
SELECT chave_acesso, num_item, concat_ws(' | ', p1, p2, p3) AS descricao_problema FROM texts"""

# Store diagnostics.

ORPHAN_ITEMS = f"""SELECT i.chave_acesso, count(*) AS qtd_itens,
  round({_xsum('i.valor_produto')} * 100) / 100 AS valor_total,
  min(i.carregado_em) AS primeiro_carregamento
FROM nfe_itens i ANTI JOIN nfe_cabecalho h ON i.chave_acesso = h.chave_acesso
GROUP BY i.chave_acesso"""

HEADERS_WITHOUT_ITEMS = """SELECT h.chave_acesso, h.emit_cnpj, h.emit_nome, h.data_emissao, h.ambiente,
  h.arquivo_origem
FROM nfe_cabecalho h ANTI JOIN nfe_itens i ON h.chave_acesso = i.chave_acesso"""

SUPPLIER_NAME_CONFLICTS = """SELECT emit_cnpj, count(DISTINCT emit_nome) AS qtd_nomes,
  list_sort(list(DISTINCT emit_nome) FILTER (WHERE emit_nome IS NOT NULL)) AS nomes,
  count(*) AS qtd_notas
FROM nfe_cabecalho WHERE emit_cnpj IS NOT NULL
GROUP BY emit_cnpj HAVING count(DISTINCT emit_nome) >= 2"""

TOTALS_RECONCILIATION = f"""WITH sums AS (
  SELECT chave_acesso,
    {_xsum('valor_produto')} AS itens_vprod,
    {_xsum('icms_valor_declarado')} AS itens_icms,
    {_xsum('pis_valor_declarado')} AS itens_pis,
    {_xsum('cofins_valor_declarado')} AS itens_cofins
  FROM nfe_itens GROUP BY chave_acesso
),
difs AS (
  SELECT t.chave_acesso, s.itens_vprod, s.itens_icms, s.itens_pis, s.itens_cofins,
    round((t.vprod_total - s.itens_vprod) * 100) / 100 AS dif_vprod,
    round((t.icms_total - s.itens_icms) * 100) / 100 AS dif_icms,
    round((t.pis_total - s.itens_pis) * 100) / 100 AS dif_pis,
    round((t.cofins_total - s.itens_cofins) * 100) / 100 AS dif_cofins
  FROM nfe_totais t LEFT JOIN sums s ON t.chave_acesso = s.chave_acesso
)
SELECT *, (abs(dif_vprod) > 0.02) OR (abs(dif_icms) > 0.02) OR (abs(dif_pis) > 0.02)
  OR (abs(dif_cofins) > 0.02) AS divergente
FROM difs"""

LEDGER_UPSERT = """SELECT arquivo, status, detalhes, processado_em FROM (
  SELECT *, row_number() OVER (PARTITION BY arquivo
    ORDER BY processado_em DESC, status DESC, detalhes DESC NULLS LAST) AS rn
  FROM arquivos_processados
) WHERE rn = 1"""

CFOP_DIRECTION_BALANCE = f"""WITH {AUDITED_ROWS}
SELECT emit_cnpj, cfop_categoria, count(*) AS qtd_itens, count(DISTINCT chave_acesso) AS qtd_notas,
  round({_xsum('valor_produto')} * 100) / 100 AS valor_total
FROM audited WHERE flag_nota_homologacao = false
GROUP BY emit_cnpj, cfop_categoria"""

SUPPLIER_ALERT_PROFILE = f"""WITH {_ALERTS}
SELECT emit_cnpj, emit_nome, count(*) AS qtd_alertas,
  count(*) FILTER (WHERE severidade = 'ALTA') AS qtd_alta,
  count(*) FILTER (WHERE severidade = 'MÉDIA') AS qtd_media,
  count(*) FILTER (WHERE severidade = 'BAIXA') AS qtd_baixa,
  round({_xsum('divergencia_total_abs')} * 100) / 100 AS divergencia_total,
  max(divergencia_total_abs) AS maior_divergencia
FROM alerts GROUP BY emit_cnpj, emit_nome"""

# The six audit tables, as far as the data checks and row counts need them.
_LAYERS = f"""{SUMMARY_ROWS},
alerts AS (
  SELECT *,
    CASE WHEN coalesce(abs(icms_divergencia) > 50, false) OR coalesce(abs(pis_divergencia) > 20, false)
           OR coalesce(abs(cofins_divergencia) > 20, false) THEN 'ALTA'
         WHEN coalesce(abs(icms_divergencia) > 10, false) OR coalesce(abs(pis_divergencia) > 5, false)
           OR coalesce(abs(cofins_divergencia) > 5, false) THEN 'MÉDIA'
         ELSE 'BAIXA' END AS severidade,
    row_number() OVER () AS prioridade
  FROM audited
  WHERE flag_item_inconsistente = true AND flag_nota_homologacao = false
),
suppliers AS (
  SELECT emit_cnpj, emit_nome,
    round({_xsum('total_produtos')} * 100) / 100 AS total_mercadorias
  FROM summary {_PRODUCTION} GROUP BY emit_cnpj, emit_nome
),
monthly AS (
  SELECT {WALL_MONTH} AS ano_mes, count(*) AS qtd_notas
  FROM summary {_PRODUCTION} GROUP BY 1
),
cfops AS (
  SELECT cfop, cfop_categoria, cfop_descricao, count(*) AS qtd_itens
  FROM audited WHERE flag_nota_homologacao = false
  GROUP BY cfop, cfop_categoria, cfop_descricao
)"""

_NOT_NULL_ROWS = """
  SELECT 'silver_nfe_itens_calculado' AS tabela, 'chave_acesso' AS coluna,
    count(*) FILTER (WHERE chave_acesso IS NULL) AS violacoes FROM audited
  UNION ALL SELECT 'silver_nfe_itens_calculado', 'valor_produto',
    count(*) FILTER (WHERE valor_produto IS NULL) FROM audited
  UNION ALL SELECT 'silver_nfe_itens_calculado', 'cfop_categoria',
    count(*) FILTER (WHERE cfop_categoria IS NULL) FROM audited
  UNION ALL SELECT 'silver_nfe_resumo', 'chave_acesso',
    count(*) FILTER (WHERE chave_acesso IS NULL) FROM summary
  UNION ALL SELECT 'silver_nfe_resumo', 'total_produtos',
    count(*) FILTER (WHERE total_produtos IS NULL) FROM summary
  UNION ALL SELECT 'gold_impostos_por_fornecedor', 'emit_cnpj',
    count(*) FILTER (WHERE emit_cnpj IS NULL) FROM suppliers
  UNION ALL SELECT 'gold_impostos_por_fornecedor', 'total_mercadorias',
    count(*) FILTER (WHERE total_mercadorias IS NULL) FROM suppliers
  UNION ALL SELECT 'gold_alertas_inconsistencia', 'prioridade',
    count(*) FILTER (WHERE prioridade IS NULL) FROM alerts
  UNION ALL SELECT 'gold_evolucao_mensal', 'ano_mes',
    count(*) FILTER (WHERE ano_mes IS NULL) FROM monthly
  UNION ALL SELECT 'gold_analise_cfop', 'cfop',
    count(*) FILTER (WHERE cfop IS NULL) FROM cfops"""


def _repeated(table: str, source: str, column: str) -> str:
    return f"""SELECT '{table}', '{column}', count(*) FROM (
    SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"""


_UNIQUE_ROWS = f"""
  SELECT tabela, coluna, violacoes FROM (SELECT NULL::VARCHAR AS tabela, NULL::VARCHAR AS coluna,
    NULL::BIGINT AS violacoes WHERE false)
  UNION ALL {_repeated('silver_nfe_resumo', 'summary', 'chave_acesso')}
  UNION ALL {_repeated('gold_impostos_por_fornecedor', 'suppliers', 'emit_cnpj')}
  UNION ALL {_repeated('gold_evolucao_mensal', 'monthly', 'ano_mes')}
  UNION ALL {_repeated('gold_analise_cfop', 'cfops', 'cfop')}"""

_ACCEPTED_ROWS = """
  SELECT 'silver_nfe_itens_calculado' AS tabela, 'cfop_categoria' AS coluna,
    count(DISTINCT cfop_categoria) FILTER (WHERE cfop_categoria NOT IN ('Entrada Estadual',
      'Entrada Interestadual', 'Entrada Exterior', 'Saída Estadual', 'Saída Interestadual',
      'Saída Exterior', 'CFOP Desconhecido')) AS violacoes FROM audited
  UNION ALL SELECT 'gold_alertas_inconsistencia', 'severidade',
    count(DISTINCT severidade) FILTER (WHERE severidade NOT IN ('ALTA', 'MÉDIA', 'BAIXA')) FROM alerts"""

CHECK_NOT_NULL = f"WITH {_LAYERS} {_NOT_NULL_ROWS}"

CHECK_UNIQUE = f"WITH {_LAYERS} {_UNIQUE_ROWS}"

CHECK_ACCEPTED_VALUES = f"WITH {_LAYERS} {_ACCEPTED_ROWS}"

QUALITY_REPORT = f"""WITH {_LAYERS},
checks AS (
  SELECT *, 'not_null' AS teste FROM ({_NOT_NULL_ROWS})
  UNION ALL SELECT *, 'unique' FROM ({_UNIQUE_ROWS})
  UNION ALL SELECT *, 'accepted_values' FROM ({_ACCEPTED_ROWS})
)
SELECT tabela, coluna, teste, violacoes, violacoes = 0 AS passou FROM checks"""

_MART_COUNTS = """
  SELECT 'gold_impostos_por_fornecedor' AS tabela, count(*) AS linhas FROM suppliers
  UNION ALL SELECT 'gold_alertas_inconsistencia', count(*) FROM alerts
  UNION ALL SELECT 'gold_evolucao_mensal', count(*) FROM monthly
  UNION ALL SELECT 'gold_analise_cfop', count(*) FROM cfops"""

MATERIALIZE_LAYERS = f"""WITH {_LAYERS}
  SELECT 'silver_nfe_itens_calculado' AS tabela, count(*) AS linhas FROM audited
  UNION ALL SELECT 'silver_nfe_resumo', count(*) FROM summary
  UNION ALL {_MART_COUNTS}"""

PUBLISH_MARTS = f"WITH {_LAYERS} {_MART_COUNTS}"

TOP_SUPPLIERS = f"""SELECT emit_nome, qtd_notas, total_mercadorias, carga_tributaria_total
FROM ({SUPPLIER_TAX_SUMMARY})
ORDER BY total_mercadorias DESC NULLS LAST, emit_cnpj ASC NULLS LAST, emit_nome ASC NULLS LAST
LIMIT 3"""

INVOICE_NUMBER_GAPS = """WITH numbers AS (
  SELECT DISTINCT emit_cnpj, CAST(trim(serie) AS BIGINT) AS serie, CAST(trim(numero_nf) AS BIGINT) AS numero
  FROM nfe_cabecalho
  WHERE ambiente <> '2' AND emit_cnpj IS NOT NULL
    AND regexp_full_match(trim(serie), '[0-9]{1,9}') AND regexp_full_match(trim(numero_nf), '[0-9]{1,9}')
), pairs AS (
  SELECT *, lead(numero) OVER (PARTITION BY emit_cnpj, serie ORDER BY numero) AS proximo FROM numbers
)
SELECT emit_cnpj, serie, numero + 1 AS numero_inicial, proximo - 1 AS numero_final, proximo - numero - 1 AS qtd_faltante
FROM pairs WHERE proximo > numero + 1"""
