"""Queries that build a knowledge base from a crawl log and search it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import crawl, search, web
from docfacts.operators.chunks import chunk_texts, embed_chunks
from docfacts.operators.joins import with_row_counts
from docfacts.operators.plugins import Model
from docfacts.plans.knowledge_base import KnowledgeBase
from docfacts.plans.vector_index import VectorIndex
from docfacts.sources.inputs import read_input, read_repartitioned
from docfacts.sources.scratch import new_folder


def web_select_pages(
    spark: SparkSession, data_dir: str, page_type: str = "actors"
) -> DataFrame:
    """Return the live pages of the given type, each with its current fetch."""
    fetches = read_input(spark, data_dir, "crawled_pages")
    return crawl.live_pages(crawl.of_page_type(fetches, page_type))


def web_html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and article text from every fetch that returned HTML."""
    fetches = read_repartitioned(spark, data_dir, "crawled_pages").filter(
        F.col("html").isNotNull()
    )
    return web.read_articles(
        fetches.select("fetch_id", "url", "html"), "title", "body_text"
    )


def web_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the same-site links from each fetch."""
    return web.page_links(read_repartitioned(spark, data_dir, "crawled_pages"))


def _read_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = read_repartitioned(spark, data_dir, "crawled_pages")
    return fetches.filter(web.is_live()).select("fetch_id", "url", "html")


def web_extract_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject's name, birth date and career highlights from every fetched page."""
    pages = _read_live_pages(spark, data_dir)
    return web.read_articles(pages, "subject_name", "birth_date", "highlights")


def web_key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key events and their years from every fetched page."""
    articles = web.read_articles(_read_live_pages(spark, data_dir), "events")
    return web.event_rows(articles, "fetch_id", "url")


def crawl_page_type(
    spark: SparkSession, data_dir: str, page_type: str = "actors"
) -> DataFrame:
    """Return the pages of the given type reachable from its index pages, with their crawl depth."""
    return crawl.crawl(read_input(spark, data_dir, "crawled_pages"), page_type)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL."""
    return crawl.resolve_redirects(read_input(spark, data_dir, "crawled_pages"))


def build_knowledge_base(
    spark: SparkSession, data_dir: str, page_type: str = "actors"
) -> DataFrame:
    """Store facts, events and embedded chunks for one page type, and return page facts joined to chunks."""
    kb = KnowledgeBase(spark, new_folder(spark, "knowledge"))
    kb.refresh(read_input(spark, data_dir, "crawled_pages"), page_type)
    pages = with_row_counts(kb.facts.read(), kb.events.read(), "url", "n_events")
    return pages.join(kb.chunks.read(), "url", "left").select(
        "url",
        "chunk_index",
        "chunk_text",
        "subject_name",
        "birth_date",
        F.size("highlights").alias("n_highlights"),
        "n_events",
        "embedding",
    )


def ask_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a knowledge base from all crawled pages and query it with each question's text."""
    kb = KnowledgeBase(spark, new_folder(spark, "knowledge"))
    kb.refresh(read_input(spark, data_dir, "crawled_pages"))
    return kb.ask(read_input(spark, data_dir, "kb_questions"), k=5)


def hybrid_knowledge_search(
    spark: SparkSession, data_dir: str, embedder: Model | None = None
) -> DataFrame:
    """Build and index a knowledge base, then run hybrid keyword and vector search with each question's filters."""
    kb = KnowledgeBase(spark, new_folder(spark, "knowledge"), embedder)
    index_dir = new_folder(spark, "index")
    kb.refresh(read_input(spark, data_dir, "crawled_pages"))
    kb.build_index(index_dir)
    return kb.search(read_input(spark, data_dir, "kb_questions"), index_dir, k=10)


def text_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into 100-word chunks with a 20-word overlap."""
    return chunk_texts(
        read_repartitioned(spark, data_dir, "documents"), "doc_id", "text"
    )


def chunk_embeddings(
    spark: SparkSession, data_dir: str, embedder: Model | None = None
) -> DataFrame:
    """Embed every chunk, write the result to Parquet and return the stored rows."""
    embedded_chunks = embed_chunks(text_chunks(spark, data_dir), embedder)
    output_dir = new_folder(spark, "chunks")
    embedded_chunks.write.parquet(output_dir)
    return (
        spark.read.schema(embedded_chunks.schema)
        .parquet(output_dir)
        .select(
            "doc_id",
            "chunk_index",
            "chunk_text",
            F.size("embedding").alias("n_dimensions"),
            "embedding",
        )
    )


def knowledge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages for each question by vector similarity."""
    questions = read_input(spark, data_dir, "kb_questions")
    return search.vector_search(
        questions, read_input(spark, data_dir, "kb_passages"), k=10
    )


def filtered_knowledge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 live pages that match each question's filters, ranked by vector similarity."""
    return search.filtered_search(
        read_input(spark, data_dir, "kb_questions"),
        read_input(spark, data_dir, "kb_passages"),
        crawl.live_facts(read_repartitioned(spark, data_dir, "crawled_pages")),
        k=5,
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages for each question by BM25 score."""
    questions = read_input(spark, data_dir, "kb_questions")
    return search.keyword_search(
        questions, read_repartitioned(spark, data_dir, "kb_passages"), k=10
    )


def approx_knowledge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index of the passages and return 10 approximate nearest neighbours per question."""
    index = VectorIndex.build(
        read_repartitioned(spark, data_dir, "kb_passages"), new_folder(spark, "index")
    )
    return index.search(read_input(spark, data_dir, "kb_questions"), k=10).drop(
        "page_url"
    )
