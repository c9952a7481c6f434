"""Input table schemas, and the source and column names shared across jobs."""

ARTICLES = "pubmed"
TRIALS = "clinical_trials"

# Publication sources, in the order used to list a drug's mentions.
SOURCES = (ARTICLES, TRIALS)

# Fields of a cleaned publication, which each mention also carries.
PUBLICATION_FIELDS = ("id", "title", "date", "journal")

# Provenance columns record a row's position in its input; they are metadata, not content.
LINE_NO = "line_no"
MERGE_ORDER = ("origin_rank", "origin_no", "record_no")
PROVENANCE = (LINE_NO, "origin", *MERGE_ORDER)

DICTIONARY_SCHEMA = "line_no BIGINT, atccode STRING, drug STRING"
RAW_ARTICLE_SCHEMA = (
    "line_no BIGINT, id STRING, title STRING, date STRING, journal STRING"
)
RAW_TRIAL_SCHEMA = (
    "line_no BIGINT, id STRING, scientific_title STRING, date STRING, journal STRING"
)
PUBLICATION_SCHEMA = "id STRING, title STRING, date DATE, journal STRING"
ORIGIN_SCHEMA = "origin STRING, origin_rank BIGINT, origin_no BIGINT, record_no BIGINT"
MERGED_ARTICLE_SCHEMA = (
    f"{ORIGIN_SCHEMA}, id STRING, title STRING, date STRING, journal STRING"
)
CLEANED_PUBLICATION_SCHEMA = f"line_no BIGINT, {ORIGIN_SCHEMA}, {PUBLICATION_SCHEMA}"

TABLE_SCHEMAS = {
    "drugs": DICTIONARY_SCHEMA,
    "drug_updates": DICTIONARY_SCHEMA,
    "pubmed": f"{RAW_ARTICLE_SCHEMA}, received_at TIMESTAMP_NTZ",
    "clinical_trials": f"{RAW_TRIAL_SCHEMA}, received_at TIMESTAMP_NTZ",
    "pubmed_files": (
        "file_no BIGINT, file_key STRING, file_format STRING, content BINARY, "
        "received_at TIMESTAMP_NTZ"
    ),
    "pubmed_revisions": (
        "revision_no BIGINT, change_type STRING, id STRING, title STRING, date STRING, "
        "journal STRING, revised_at TIMESTAMP_NTZ"
    ),
    "transaction_lines": (
        "date DATE, client_id BIGINT, prop_id BIGINT, prod_price DECIMAL(18,2), prod_qty INT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "product_nomenclature": "product_id BIGINT, product_type STRING",
}
