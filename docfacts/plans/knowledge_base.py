"""A knowledge base of facts, events and embedded chunks, updated incrementally from a crawl log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions import urls
from docfacts.functions.vectors import DIMENSIONS, cosine
from docfacts.operators.chunks import chunk_texts, embed_chunks
from docfacts.operators.crawl import FETCH_ORDER, current_versions, of_page_type
from docfacts.operators.joins import (
    semi_join_keys,
    broadcast_lookup_join,
    lookup_join,
    filter_new_or_updated_rows,
)
from docfacts.operators.partitions import repartition_if_small
from docfacts.operators.plugins import Model
from docfacts.operators.ranking import with_row_numbers
from docfacts.operators.search import (
    COSINE_DECIMALS,
    FILTER_COLUMNS,
    fuse_rankings,
    keyword_search,
)
from docfacts.operators.web import event_rows, is_live, read_articles
from docfacts.plans.parallel import run_concurrently
from docfacts.plans.vector_index import VectorIndex
from docfacts.sources.scratch import checkpoint, new_folder, staged
from docfacts.sources.tables import Table, TableSpec

FACTS = TableSpec(
    "facts",
    "url STRING, fetch_id BIGINT, page_type STRING, title STRING, subject_name STRING,"
    " birth_date DATE, highlights ARRAY<STRING>",
    merge_key=("url",),
)
EVENTS = TableSpec(
    "events",
    "url STRING, event_index INT, event_year INT, event_text STRING",
    merge_key=("url",),
)
CHUNKS = TableSpec(
    "chunks",
    "url STRING, chunk_index INT, chunk_text STRING, embedding ARRAY<FLOAT>",
    merge_key=("url",),
)

# Latest applied fetch per URL. Deleted pages stay as tombstones so older fetches cannot restore them.
VERSIONS = TableSpec(
    "versions", "url STRING, fetched_at TIMESTAMP, fetch_id BIGINT", merge_key=("url",)
)

# Fact columns included in every search hit.
_FACT_COLUMNS = ("subject_name", "birth_date")


def read_fetches(fetches: DataFrame, versions: DataFrame) -> DataFrame:
    """Parse the fetches listed in ``versions`` into articles with ``page_type`` and ``live`` columns."""
    selected_fetches = repartition_if_small(
        semi_join_keys(fetches, versions.select("fetch_id")), fetches
    )
    return read_articles(
        selected_fetches.withColumns(
            {"live": is_live(), "page_type": urls.page_type(F.col("url"))}
        )
    )


def _replace_zero_embeddings(df: DataFrame, is_question: bool) -> DataFrame:
    """Append two dimensions so question-chunk cosine similarity is 0 if either ``embedding`` was zero."""
    is_zero = F.forall("embedding", lambda value: value == 0).cast("float")
    extra_dims = [is_zero, F.lit(0).cast("float")]
    return df.withColumn(
        "embedding",
        F.concat("embedding", F.array(*extra_dims[:: -1 if is_question else 1])),
    )


class KnowledgeBase:
    """Knowledge base tables at ``location``, created if missing. ``embedder`` defaults to feature hashing."""

    def __init__(
        self, spark: SparkSession, location: str, embedder: Model | None = None
    ):
        self.spark = spark
        self.embedder = embedder
        self.tables = [
            Table.create(spark, location, spec)
            for spec in (FACTS, EVENTS, CHUNKS, VERSIONS)
        ]
        self.facts, self.events, self.chunks, self.versions = self.tables

    def refresh(
        self,
        fetches: DataFrame,
        page_type: str | None = None,
        run_id: str | None = None,
    ) -> None:
        """Upsert new and edited pages and delete removed ones. Fetches may arrive out of order.

        Changes are detected from metadata columns, and only their HTML is parsed, map-side.
        Versions are committed last, so an interrupted refresh can safely be rerun.
        """
        if page_type is not None:
            fetches = of_page_type(fetches, page_type)
        new_versions = filter_new_or_updated_rows(
            current_versions(fetches), self.versions.read(), ["url"], FETCH_ORDER
        )
        with staged(read_fetches(fetches, new_versions)) as changed_pages:
            if changed_pages.groupBy("url").count().filter("count > 1").take(1):
                changed_pages = changed_pages.dropDuplicates(["url"])
            live_pages = changed_pages.filter("live")
            chunks = embed_chunks(
                chunk_texts(live_pages, "url", "body_text"), self.embedder
            )
            run_concurrently(
                self.spark,
                lambda: self.facts.merge(live_pages, changed_pages, run_id),
                lambda: self.events.merge(
                    event_rows(live_pages, "url"), changed_pages, run_id
                ),
                lambda: self.chunks.merge(chunks, changed_pages, run_id),
            )
            self.versions.merge(changed_pages, changed_pages, run_id)

    def build_index(self, index_dir: str) -> None:
        """Write the current chunks, with IDs and page facts, and their vector index to a new directory."""
        chunks = broadcast_lookup_join(
            self.chunks.read(),
            self.facts.read().select("url", "page_type", *_FACT_COLUMNS),
            ["url"],
        )
        passages = with_row_numbers(chunks.orderBy("url", "chunk_index"), "passage_id")
        passages = passages.withColumns(
            {"page_url": F.col("url"), "born": F.year("birth_date")}
        )
        passages.drop("embedding").write.parquet(f"{index_dir}/passages")
        passage_vectors = _replace_zero_embeddings(passages, is_question=False)
        VectorIndex.build(
            passage_vectors, index_dir, _infer_dimensions(passage_vectors)
        )

    def search(
        self,
        questions: DataFrame,
        index_dir: str,
        k: int = 10,
        vector_weight: float = 1.0,
    ) -> DataFrame:
        """Fuse each question's top ``k`` keyword and vector hits from ``index_dir``, and attach their facts.

        ``questions`` has columns ``(question_id, question)`` and optional filters ``page_type``,
        ``born_from`` and ``born_to``. Questions are embedded with the same model as the chunks.
        """
        null_filters = {
            name: F.lit(None).cast(dtype)
            for name, dtype in zip(FILTER_COLUMNS, ("string", "int", "int"))
        }
        queries = questions.drop("embedding").withColumns(
            {n: v for n, v in null_filters.items() if n not in questions.columns}
        )
        queries = embed_chunks(
            queries.withColumn("chunk_text", F.col("question")), self.embedder
        )
        queries = checkpoint(_replace_zero_embeddings(queries, is_question=True))
        passages = self.spark.read.parquet(f"{index_dir}/passages")
        index = VectorIndex(self.spark, index_dir, _infer_dimensions(queries))

        passage_texts = passages.withColumn("passage_text", F.col("chunk_text"))
        rankings = keyword_search(
            queries, passage_texts, k, filtered=True
        ), index.widening_search(queries, k)
        hits = fuse_rankings(*rankings, vector_weight).join(
            queries.select("question_id", "embedding"), "question_id"
        )
        hits = checkpoint(hits.withColumnRenamed("embedding", "asked"))
        passage_ids = hits.select("passage_id").distinct()
        matched_passages = semi_join_keys(passages, passage_ids).join(
            semi_join_keys(
                index.entries.select("passage_id", "embedding"), passage_ids
            ),
            "passage_id",
        )
        return lookup_join(hits, matched_passages, ["passage_id"]).select(
            *(
                "question_id",
                "url",
                "chunk_index",
                "hit_rank",
                "keyword_rank",
                "vector_rank",
            ),
            F.bround(cosine(F.col("asked"), F.col("embedding")), COSINE_DECIMALS).alias(
                "similarity"
            ),
            "chunk_text",
            *_FACT_COLUMNS,
        )

    def ask(self, questions: DataFrame, k: int = 5) -> DataFrame:
        """Index the current chunks and return the top ``k`` search hits per ``(question_id, question)``.

        Feature hashing loses information compared with keyword matching, so without a custom embedder,
        vector hits are down-weighted to only fill gaps in the keyword results.
        """
        index_dir = new_folder(self.spark, "index")
        self.build_index(index_dir)
        hits = self.search(
            questions.select("question_id", "question"),
            index_dir,
            k,
            1.0 if self.embedder else 0.01,
        )
        return hits.filter(F.col("hit_rank") <= k).select(
            "question_id",
            "hit_rank",
            "url",
            *_FACT_COLUMNS,
            "chunk_index",
            "chunk_text",
            "similarity",
        )


def _infer_dimensions(df: DataFrame) -> int:
    return (df.select(F.size("embedding")).first() or [DIMENSIONS])[0]
