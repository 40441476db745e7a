"""SQL (DuckDB) stating the results of the review jobs over the stored tables."""

from nfaudit.plans.audit_sql import AUDITED_ROWS, SUMMARY_ROWS, WALL_MONTH

AUDIT_SAMPLE = f"""WITH {SUMMARY_ROWS},
worth AS (
  SELECT chave_acesso, emit_cnpj, CAST(round(total_produtos * 100) AS HUGEINT) AS cents
  FROM summary WHERE nota_homologacao = false AND isfinite(total_produtos) AND round(total_produtos * 100) > 0
),
laid AS (SELECT *, sum(cents) OVER (ORDER BY chave_acesso) AS until FROM worth),
points AS (SELECT *, (until + 5000000) // 10000000 - (until - cents + 5000000) // 10000000 AS selecoes FROM laid)
SELECT chave_acesso, emit_cnpj, cents / 100 AS valor, until / 100 AS acumulado, CAST(selecoes AS BIGINT) AS selecoes
FROM points WHERE selecoes > 0"""


def _label(column: str) -> str:
    return f"CASE WHEN grouping({column}) = 1 THEN 'Todos' ELSE {column} END AS {column}"


def _cents(column: str) -> str:
    return f"round(CAST(sum(CAST({column} AS DECIMAL(18,6))) AS DOUBLE) * 100) / 100"


DASHBOARD_CUBE = f"""WITH {AUDITED_ROWS},
placed AS (
  SELECT *, {WALL_MONTH} AS ano_mes, left(chave_acesso, 2) AS uf FROM audited WHERE flag_nota_homologacao = false
)
SELECT {_label('ano_mes')}, {_label('uf')}, {_label('ncm_categoria')}, {_label('cfop_categoria')},
  count(DISTINCT chave_acesso) AS qtd_notas, count(*) AS qtd_itens,
  {_cents('valor_produto')} AS total_mercadorias, {_cents('icms_valor_declarado')} AS icms_total,
  {_cents('pis_valor_declarado')} AS pis_total, {_cents('cofins_valor_declarado')} AS cofins_total,
  CAST(sum(CAST(flag_item_inconsistente AS BIGINT)) AS BIGINT) AS itens_inconsistentes
FROM placed GROUP BY CUBE (placed.ano_mes, placed.uf, placed.ncm_categoria, placed.cfop_categoria)"""

NCM_CORRECTIONS = r"""WITH named AS (
  SELECT *, lower(regexp_replace(descricao_produto, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS produto,
    coalesce(regexp_full_match(ncm, '[0-9]{8}'), false) AS completo
  FROM nfe_itens
),
codes AS (SELECT produto, ncm, count(*) AS n FROM named WHERE completo AND produto <> '' GROUP BY produto, ncm),
totals AS (SELECT produto, sum(n) AS total FROM codes GROUP BY produto),
most AS (SELECT produto, ncm AS sugerido, n FROM codes JOIN totals USING (produto) WHERE n * 2 > total)
SELECT id, chave_acesso, num_item, descricao_produto, ncm, sugerido AS ncm_sugerido,
  coalesce(n, 0) AS itens_a_favor, CAST(coalesce(total, 0) AS BIGINT) AS itens_com_codigo
FROM named LEFT JOIN totals USING (produto) LEFT JOIN most USING (produto)
WHERE NOT completo OR ncm <> sugerido"""

REPEATED_BILLING = f"""WITH {AUDITED_ROWS},
billed AS (
  SELECT chave_acesso, emit_cnpj, coalesce(dest_cnpj, dest_nome) AS cliente, {_cents('valor_produto')} AS valor,
    CASE WHEN regexp_matches(data_emissao, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(left(data_emissao, 10) AS DATE) END AS dia,
    list_sort(list({{'c': codigo_produto, 'q': quantidade, 'v': valor_produto}})) AS bens
  FROM audited WHERE flag_nota_homologacao = false GROUP BY chave_acesso, emit_cnpj, dest_cnpj, dest_nome, data_emissao
),
placed AS (
  SELECT *, row_number() OVER w AS repeticao, lag(chave_acesso) OVER w AS chave_anterior, lag(dia) OVER w AS antes
  FROM billed WHERE emit_cnpj IS NOT NULL AND cliente IS NOT NULL
  WINDOW w AS (PARTITION BY emit_cnpj, cliente, CAST(bens AS VARCHAR) ORDER BY dia NULLS LAST, chave_acesso)
)
SELECT chave_acesso, chave_anterior, emit_cnpj, repeticao, CAST(dia - antes AS INTEGER) AS dias, valor FROM placed WHERE repeticao > 1"""
