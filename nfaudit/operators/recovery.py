"""Files that the log calls loaded, compared with what the stores hold of their invoices.

A run can fail between its stores, or a store can be restored from an older
copy.  Such a file is never loaded again by itself, because its log row says
that it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nfaudit.operators import ingest
from nfaudit.sources import documents, tables

REJECTED, ABSENT, OUTDATED, REPLACED, INCOMPLETE, WHOLE = "rejeitado", "ausente", "desatualizado", "substituido", "incompleto", "integro"
#: What has to be loaded again.
LOST = (ABSENT, OUTDATED, INCOMPLETE)


def _item_numbers(numbers) -> F.Column:
    """Item numbers in order, comparable with NULL as a value of its own."""
    return F.sort_array(F.transform(numbers, lambda n: F.coalesce(n.cast("long"), F.lit(-(2**40)))))


def judge_loaded_files(files: DataFrame, log: DataFrame, held: dict[str, DataFrame]) -> DataFrame:
    """Each done file with its parsed invoice and what the stores hold of it.

    ``situacao`` is the first that holds: ``rejeitado`` (no valid invoice),
    ``ausente`` (no header), ``desatualizado`` (the header is from another file
    that was not loaded after this one), ``substituido`` (from another file that
    was), ``incompleto`` (no totals, or other items than the file's) or ``integro``.
    """
    successes = log.where(F.col("status") == ingest.STATUS_SUCCESS).groupBy("arquivo").agg(F.max("processado_em").alias("carregado"))
    done = ingest.done_names(ingest.log_rows_for(log, files))
    judged = documents.assessed_documents(documents.spread_for_parsing(files).join(done, "arquivo", "left_semi"))
    valid = F.col("status") == ingest.STATUS_SUCCESS
    parsed = judged.select(
        "arquivo", "modification_time", F.col("motivo").alias("rejeicao"), F.when(valid, F.col("chave_acesso")).alias("chave_acesso"), F.when(valid, F.col("inf")).alias("inf"),
    ).join(successes, "arquivo", "left")

    wanted = parsed.select("chave_acesso").distinct()
    of_wanted = lambda name: held[name].join(wanted, "chave_acesso", "left_semi")
    source = successes.select(F.col("arquivo").alias("arquivo_origem"), F.col("carregado").alias("origem_carregada"))
    headers = of_wanted(tables.HEADERS).select("chave_acesso", "arquivo_origem", F.lit(True).alias("tem_cabecalho")).join(source, "arquivo_origem", "left")
    totals = of_wanted(tables.TOTALS).select("chave_acesso", F.lit(True).alias("tem_totais"))
    # collect_list leaves out NULLs, so numbers are wrapped.
    items = of_wanted(tables.ITEMS).groupBy("chave_acesso").agg(F.collect_list(F.struct("num_item")).alias("armazenados"))
    stored = parsed.join(headers, "chave_acesso", "left").join(totals, "chave_acesso", "left").join(items, "chave_acesso", "left")

    nothing = F.array().cast("array<int>")
    in_file, in_store = F.coalesce("inf.itens.num_item", nothing), F.coalesce("armazenados.num_item", nothing)
    other_file = ~F.col("arquivo_origem").eqNullSafe(F.col("arquivo"))
    situation = (
        F.when(F.col("rejeicao").isNotNull(), REJECTED)
        .when(F.col("tem_cabecalho").isNull(), ABSENT)
        .when(other_file & ~F.coalesce(F.col("origem_carregada") >= F.col("carregado"), F.lit(False)), OUTDATED)
        .when(other_file, REPLACED)
        .when(F.col("tem_totais").isNull() | (_item_numbers(in_file) != _item_numbers(in_store)), INCOMPLETE)
        .otherwise(WHOLE)
    )
    counted = lambda numbers: F.when(F.col("rejeicao").isNull(), F.size(numbers).cast("long"))
    return stored.select(
        "arquivo", "chave_acesso", "modification_time", "carregado", "inf",
        situation.alias("situacao"), counted(in_file).alias("itens_arquivo"), counted(in_store).alias("itens_armazenados"),
    )


def latest_loads(lost: DataFrame) -> DataFrame:
    """Per access key the file that was loaded last, ties going to the greater name, as a winning version."""
    file = F.struct("arquivo", "inf", "modification_time")
    return lost.groupBy("chave_acesso").agg(F.max_by(file, F.struct("carregado", "arquivo")).alias("_file")).select("chave_acesso", "_file.*")
