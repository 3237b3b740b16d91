"""Check query plans for extra scans, Python UDF calls and shuffles that small corpora would hide."""

import pytest

from tallyloom.llm.bpe import round_trip_documents
from tallyloom.llm.html_text import extract_main_text
from tallyloom.llm.label_model import LabelModel
from tallyloom.llm.language import identify_languages, filter_documents_by_language
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.quality import filter_documents_by_quality
from tallyloom.llm.queries import BYTE_TOKENIZER
from tallyloom.llm.secret_scan import redact_secrets, scan_secrets
from tallyloom.llm.tokens import get_tokenizer_path

REFERENCES = {"first": b" some words "}
PAGE_COLUMNS = ("doc_id AS page_id", "source AS url", "text AS html")
OPERATORS = {
    "quality filter": lambda docs: filter_documents_by_quality(
        docs, LabelModel(0.5, {"letters": 0.9})
    ),
    "languages": lambda docs: identify_languages(docs, REFERENCES),
    "language filter": lambda docs: filter_documents_by_language(docs, REFERENCES),
    "secrets": lambda docs: scan_secrets(docs, model=None),
    "redaction": lambda docs: redact_secrets(docs, model=None),
    "licenses": scan_licenses,
    "round trip": lambda docs: round_trip_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER)
    ),
    "main text": lambda docs: extract_main_text(docs.selectExpr(*PAGE_COLUMNS)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_has_one_scan_one_python_udf_and_no_shuffle(awkward, capsys, name):
    OPERATORS[name](awkward).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("on_arrays("),
        plan.count("Exchange"),
    ) == (1, 1, 0)
