"""SQL (DuckDB) stating the results of the compliance jobs over the stored tables."""

ICMS_MONTHLY_ASSESSMENT = """WITH RECURSIVE parts AS (
  SELECT i.icms_valor_declarado AS v, h.tipo_nf, h.emit_cnpj, h.dest_cnpj,
    strftime(TRY_CAST(left(h.data_emissao, 10) AS DATE), '%Y-%m') AS ano_mes
  FROM nfe_itens i JOIN nfe_cabecalho h USING (chave_acesso)
  WHERE h.ambiente <> '2' AND regexp_matches(h.data_emissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
), entries AS (
  SELECT emit_cnpj AS cnpj, ano_mes, coalesce(v, 0) AS debito, 0 AS credito FROM parts WHERE tipo_nf = '1'
  UNION ALL SELECT dest_cnpj, ano_mes, 0, coalesce(v, 0) FROM parts WHERE tipo_nf = '1'
  UNION ALL SELECT emit_cnpj, ano_mes, 0, coalesce(v, 0) FROM parts WHERE tipo_nf = '0'
), months AS (
  SELECT cnpj, ano_mes, round(sum(debito::DECIMAL(28,10)), 2)::DECIMAL(28,2) AS debitos,
    round(sum(credito::DECIMAL(28,10)), 2)::DECIMAL(28,2) AS creditos,
    row_number() OVER (PARTITION BY cnpj ORDER BY ano_mes) AS n
  FROM entries WHERE cnpj IS NOT NULL AND ano_mes IS NOT NULL GROUP BY cnpj, ano_mes
), run AS (
  SELECT cnpj, ano_mes, n, debitos, creditos, 0::DECIMAL(28,2) AS saldo_anterior,
    greatest(creditos - debitos, 0)::DECIMAL(28,2) AS saldo_final FROM months WHERE n = 1
  UNION ALL
  SELECT m.cnpj, m.ano_mes, m.n, m.debitos, m.creditos, r.saldo_final,
    greatest(m.creditos + r.saldo_final - m.debitos, 0)::DECIMAL(28,2)
  FROM run r JOIN months m ON m.cnpj = r.cnpj AND m.n = r.n + 1
)
SELECT cnpj, ano_mes, debitos::DOUBLE AS debitos, creditos::DOUBLE AS creditos, saldo_anterior::DOUBLE AS saldo_anterior,
  greatest(debitos - creditos - saldo_anterior, 0)::DOUBLE AS a_recolher, saldo_final::DOUBLE AS saldo_final FROM run"""

UNIT_PRICE_OUTLIERS = """WITH priced AS (
  SELECT i.id, i.chave_acesso, i.num_item, i.ncm, upper(trim(i.unidade, ' ' || chr(9) || chr(10) || chr(13))) AS unidade,
    CAST(round(i.valor_unitario, 4) * 10000 AS BIGINT) AS p
  FROM nfe_itens i JOIN nfe_cabecalho h USING (chave_acesso)
  WHERE h.ambiente <> '2' AND i.ncm IS NOT NULL AND i.unidade IS NOT NULL AND i.valor_unitario > 0 AND isfinite(i.valor_unitario)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ncm, unidade ORDER BY p) AS place, count(*) OVER (PARTITION BY ncm, unidade) AS n FROM priced
), middle AS (
  SELECT ncm, unidade, n, sum(CASE WHEN place = (n + 1) // 2 THEN p ELSE 0 END + CASE WHEN place = n // 2 + 1 THEN p ELSE 0 END) AS m2
  FROM ordered GROUP BY ncm, unidade, n
), far AS (
  SELECT o.*, m2, abs(2 * p - m2) AS d2, row_number() OVER (PARTITION BY o.ncm, o.unidade ORDER BY abs(2 * p - m2)) AS far_place
  FROM ordered o JOIN middle m ON m.ncm = o.ncm AND m.unidade = o.unidade
), spread AS (
  SELECT ncm, unidade, sum(CASE WHEN far_place = (n + 1) // 2 THEN d2 ELSE 0 END + CASE WHEN far_place = n // 2 + 1 THEN d2 ELSE 0 END) AS d4
  FROM far GROUP BY ncm, unidade
)
SELECT f.id, f.chave_acesso, f.num_item, f.ncm, f.unidade, f.p / 10000 AS preco, f.m2 / 20000 AS preco_mediano,
  s.d4 / 40000 AS desvio_mediano, f.n AS qtd_itens
FROM far f JOIN spread s ON s.ncm = f.ncm AND s.unidade = f.unidade WHERE 2 * f.d2 > 5 * s.d4"""

RATE_TABLE_CONFORMITY = """WITH placed AS (
  SELECT i.*, h.emit_cnpj, TRY_CAST(left(h.data_emissao, 10) AS DATE) AS dia
  FROM nfe_itens i JOIN nfe_cabecalho h USING (chave_acesso)
  WHERE regexp_matches(h.data_emissao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
), judged AS (
  SELECT p.id,
    NOT bool_or(coalesce(list_contains(a.icms, p.icms_aliquota), false)) AS no_icms,
    NOT bool_or(coalesce(list_contains(a.pis, p.pis_aliquota), false)) AS no_pis,
    NOT bool_or(coalesce(list_contains(a.cofins, p.cofins_aliquota), false)) AS no_cofins
  FROM placed p
  JOIN regimes_emitentes r ON r.emit_cnpj = p.emit_cnpj AND p.dia >= r.inicio AND p.dia <= coalesce(r.fim, DATE '9999-12-31')
  JOIN aliquotas_legais a ON a.uf = left(p.chave_acesso, 2) AND a.ncm = p.ncm AND a.regime = r.regime
    AND p.dia >= a.inicio AND p.dia <= coalesce(a.fim, DATE '9999-12-31')
  GROUP BY p.id
), flags AS (
  SELECT id, chave_acesso, num_item, emit_cnpj, ncm, icms_aliquota, pis_aliquota, cofins_aliquota,
    CASE WHEN icms_aliquota IS NOT NULL THEN no_icms END AS irregular_icms,
    CASE WHEN pis_aliquota IS NOT NULL THEN no_pis END AS irregular_pis,
    CASE WHEN cofins_aliquota IS NOT NULL THEN no_cofins END AS irregular_cofins
  FROM placed JOIN judged USING (id)
)
SELECT * FROM flags WHERE irregular_icms OR irregular_pis OR irregular_cofins"""
