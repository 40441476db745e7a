"""Diagnostics of the stores and the landing folder.

They answer the questions an auditor asks before trusting the marts: which
items have no header, which headers have no items, which issuers appear
under two names, which declared totals disagree with their items, which
files are byte-for-byte copies, which arrived late, which failed, and which
months a load changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nfaudit.functions import dates
from nfaudit.functions.money import exact_sum, r2
from nfaudit.operators import ingest as ingest_ops


def orphan_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Access keys with stored items but no stored header."""
    orphans = items.join(headers.select("chave_acesso"), on="chave_acesso", how="left_anti")
    return orphans.groupBy("chave_acesso").agg(
        F.count(F.lit(1)).alias("qtd_itens"),
        r2(exact_sum("valor_produto")).alias("valor_total"),
        F.min("carregado_em").alias("primeiro_carregamento"),
    )


def headers_without_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Stored headers whose key has no stored item."""
    return headers.join(items.select("chave_acesso"), on="chave_acesso", how="left_anti").select(
        "chave_acesso", "emit_cnpj", "emit_nome", "data_emissao", "ambiente", "arquivo_origem"
    )


def supplier_name_conflicts(headers: DataFrame) -> DataFrame:
    """Issuer ids written under two or more distinct names (exact text)."""
    per_name = headers.filter(F.col("emit_cnpj").isNotNull()).groupBy("emit_cnpj", "emit_nome").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # Names per issuer are few, so the sorted name list is a small array.
    return (
        per_name.groupBy("emit_cnpj")
        .agg(
            F.count("emit_nome").alias("qtd_nomes"),
            F.array_sort(F.collect_list("emit_nome")).alias("nomes"),
            F.sum("_n").alias("qtd_notas"),
        )
        .filter(F.col("qtd_nomes") >= 2)
        .select("emit_cnpj", "qtd_nomes", "nomes", F.col("qtd_notas").cast("long"))
    )


def totals_reconciliation(totals: DataFrame, items: DataFrame) -> DataFrame:
    """Declared invoice totals against the sums of the stored items."""
    sums = items.groupBy("chave_acesso").agg(
        exact_sum("valor_produto").alias("itens_vprod"),
        exact_sum("icms_valor_declarado").alias("itens_icms"),
        exact_sum("pis_valor_declarado").alias("itens_pis"),
        exact_sum("cofins_valor_declarado").alias("itens_cofins"),
    )
    joined = totals.join(sums, on="chave_acesso", how="left")
    pairs = (("vprod", "vprod_total"), ("icms", "icms_total"), ("pis", "pis_total"), ("cofins", "cofins_total"))
    diffs = {f"dif_{k}": r2(F.col(total) - F.col(f"itens_{k}")) for k, total in pairs}
    out = joined.withColumns(diffs)
    flag = None
    for k, _ in pairs:
        f = F.abs(F.col(f"dif_{k}")) > F.lit(0.02)
        flag = f if flag is None else flag | f
    return out.withColumn("divergente", flag).select(
        "chave_acesso", "itens_vprod", "itens_icms", "itens_pis", "itens_cofins",
        "dif_vprod", "dif_icms", "dif_pis", "dif_cofins", "divergente",
    )


def duplicate_landing_files(files: DataFrame) -> DataFrame:
    """Groups of invoice files with identical bytes (SHA-256 and length).

    The name list of a group is part of the answer, so each group's names end
    up in one row; the hashing and counting before it are partial aggregates.
    """
    keyed = files.select(
        "arquivo", "length", F.sha2(F.col("content"), 256).alias("_digest")
    )
    return (
        keyed.groupBy("_digest", "length")
        .agg(
            F.min("arquivo").alias("primeiro_arquivo"),
            F.count(F.lit(1)).alias("qtd_arquivos"),
            F.array_sort(F.collect_list("arquivo")).alias("arquivos"),
        )
        .filter(F.col("qtd_arquivos") >= 2)
        .select("primeiro_arquivo", "qtd_arquivos", F.col("length").alias("tamanho"), "arquivos")
    )


def utc_date(ts_col) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def late_arrivals(outcomes: DataFrame) -> DataFrame:
    """Loaded files that arrived in a later month than their invoice was issued."""
    loaded = outcomes.filter(F.col("status") == ingest_ops.STATUS_SUCCESS)
    issued_text = F.col("inf.data_emissao")
    arrival = utc_date(F.col("modification_time"))
    rows = loaded.select(
        "arquivo",
        "chave_acesso",
        dates.wall_clock_month(issued_text).alias("ano_mes_emissao"),
        F.date_format(arrival, "yyyy-MM").alias("ano_mes_chegada"),
        F.datediff(arrival, dates.issue_date(issued_text)).cast("int").alias("dias_atraso"),
    )
    return rows.filter(
        F.col("ano_mes_emissao").isNotNull() & (F.col("ano_mes_emissao") < F.col("ano_mes_chegada"))
    )


def failed_file_backlog(ledger: DataFrame, folder_files: DataFrame) -> DataFrame:
    """Files whose latest logged outcome is an error, with attempts and presence."""
    latest = ingest_ops.latest_outcomes(ledger).filter(F.col("status") == ingest_ops.STATUS_ERROR)
    attempts = (
        ledger.filter(F.col("status") == ingest_ops.STATUS_ERROR)
        .select("arquivo", "status", "detalhes", "processado_em")
        .distinct()
        .groupBy("arquivo")
        .agg(F.count(F.lit(1)).alias("tentativas"))
    )
    present = folder_files.select("arquivo").distinct().withColumn("na_pasta", F.lit(True))
    return (
        latest.join(attempts, on="arquivo", how="left")
        .join(present, on="arquivo", how="left")
        .select(
            "arquivo",
            F.coalesce(F.col("tentativas"), F.lit(0)).cast("long").alias("tentativas"),
            F.col("detalhes").alias("ultimo_erro"),
            F.col("processado_em").alias("ultima_tentativa"),
            F.coalesce(F.col("na_pasta"), F.lit(False)).alias("na_pasta"),
        )
    )


def invoice_resend_history(
    winners: DataFrame, stored_headers: DataFrame, stored_items: DataFrame
) -> DataFrame:
    """Keys with two or more versions (stored plus loaded) and how the item count changes."""
    stored = stored_headers.select("chave_acesso", F.col("arquivo_origem").alias("arquivo_anterior"))
    counts = stored_items.groupBy("chave_acesso").agg(F.count(F.lit(1)).alias("itens_antes"))
    joined = (
        winners.join(stored, on="chave_acesso", how="left")
        .join(counts, on="chave_acesso", how="left")
        .withColumn(
            "qtd_versoes",
            (F.col("versoes_carregadas") + F.when(F.col("arquivo_anterior").isNotNull(), 1).otherwise(0)).cast("long"),
        )
    )
    return joined.filter(F.col("qtd_versoes") >= 2).select(
        "chave_acesso",
        "qtd_versoes",
        F.col("arquivo").alias("arquivo_vencedor"),
        "arquivo_anterior",
        F.coalesce(F.col("itens_antes"), F.lit(0)).cast("long").alias("itens_antes"),
        F.coalesce(F.size(F.col("inf.itens")), F.lit(0)).cast("long").alias("itens_depois"),
    )


def months_touched(winners: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Issuer-month cells a load changes: each touched key's new cell and its old one."""
    new_cells = winners.select(
        "chave_acesso",
        "inf.emit_cnpj",
        dates.wall_clock_month(F.col("inf.data_emissao")).alias("ano_mes"),
    )
    old_cells = stored_headers.join(winners.select("chave_acesso"), on="chave_acesso", how="left_semi").select(
        "chave_acesso", "emit_cnpj", dates.wall_clock_month(F.col("data_emissao")).alias("ano_mes")
    )
    return (
        new_cells.unionByName(old_cells)
        .groupBy("emit_cnpj", "ano_mes")
        .agg(F.count_distinct("chave_acesso").alias("qtd_chaves"))
    )


def invoice_month_moves(winners: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Stored invoices whose winning resend changes their issuer or issue month.

    Such a resend restates two cells of the monthly and supplier marts: the
    one the invoice leaves and the one it joins.
    """
    new = winners.select(
        "chave_acesso",
        F.col("arquivo").alias("arquivo_vencedor"),
        F.col("inf.emit_cnpj").alias("emit_cnpj_depois"),
        dates.wall_clock_month(F.col("inf.data_emissao")).alias("ano_mes_depois"),
    )
    old = stored_headers.select(
        "chave_acesso",
        F.col("arquivo_origem").alias("arquivo_anterior"),
        F.col("emit_cnpj").alias("emit_cnpj_antes"),
        dates.wall_clock_month(F.col("data_emissao")).alias("ano_mes_antes"),
    )
    joined = new.join(old, on="chave_acesso", how="inner")
    moved = ~F.col("emit_cnpj_antes").eqNullSafe(F.col("emit_cnpj_depois")) | ~F.col("ano_mes_antes").eqNullSafe(
        F.col("ano_mes_depois")
    )
    return joined.filter(moved).select(
        "chave_acesso", "arquivo_anterior", "arquivo_vencedor",
        "emit_cnpj_antes", "ano_mes_antes", "emit_cnpj_depois", "ano_mes_depois",
    )


def invoice_number_gaps(headers: DataFrame, numbers_per_range: int = 100_000) -> DataFrame:
    """Runs of invoice numbers that are missing between a series' lowest and highest number.

    Production invoices only.  Series and number count if they are one to nine
    digits, white space around them aside; other headers are left out.  A
    series is looked through in ranges of numbers, so an issuer with very many
    invoices is spread over many tasks.
    """
    whole = lambda c: F.regexp_extract(F.col(c), r"^\s*([0-9]{1,9})\s*$", 1).try_cast("bigint")
    series = ["emit_cnpj", "serie"]
    numbers = (
        headers.filter("ambiente <> '2' AND emit_cnpj IS NOT NULL")
        .select("emit_cnpj", whole("serie").alias("serie"), whole("numero_nf").alias("numero"))
        .dropna().distinct()
        .withColumn("faixa", F.floor(F.col("numero") / numbers_per_range))
    )
    following = F.lead("primeiro").over(Window.partitionBy(*series).orderBy("faixa"))
    ranges = numbers.groupBy(*series, "faixa").agg(F.min("numero").alias("primeiro")).withColumn("seguinte", following)
    within = F.lead("numero").over(Window.partitionBy(*series, "faixa").orderBy("numero"))
    gaps = numbers.withColumn("proximo", within).join(ranges, [*series, "faixa"])
    return gaps.withColumn("proximo", F.coalesce("proximo", "seguinte")).filter("proximo > numero + 1").select(
        *series,
        (F.col("numero") + 1).alias("numero_inicial"),
        (F.col("proximo") - 1).alias("numero_final"),
        (F.col("proximo") - F.col("numero") - 1).alias("qtd_faltante"),
    )
