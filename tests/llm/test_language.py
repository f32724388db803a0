"""Tests for language identification: held-out accuracy, and each signal on synthetic pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm.language import TextModel, identify_languages, extract_visible_text
from tabfit.llm.queries import page_languages
from tabfit.sources.tables import read_table
from tests.support import assert_rows, data_dir, collect_sorted_rows

PAGE_SCHEMA = "page_id string, url string, html string"


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(documents):
    return TextModel.fit(documents.filter("crc32(text) % 2 = 0"))


@pytest.fixture(scope="module")
def held_out(documents):
    return documents.filter("crc32(text) % 2 = 1")


def test_text_model_is_accurate_on_held_out_documents(model, held_out):
    pages = held_out.selectExpr("lang AS truth", "string(NULL) AS url", "text AS html")
    predictions = identify_languages(pages, model, "truth").collect()
    assert np.mean([row.truth == row.text_lang for row in predictions]) >= 0.97


def test_host_and_markup_signals_improve_accuracy_on_short_texts(model, held_out):
    pages = held_out.selectExpr(
        "lang AS truth",
        "concat('http://site', crc32(lang) + doc_id % 3, '.com/') AS url",
        "concat(if(doc_id % 2 = 0, concat('<html lang=', lang, '>'), ''), left(text, 3)) AS html",
    )
    predictions = identify_languages(pages, model, "truth").collect()
    text_accuracy, combined_accuracy = (
        np.mean([row.truth == row[name] for row in predictions])
        for name in ("text_lang", "lang")
    )
    assert text_accuracy < 0.9 and combined_accuracy > text_accuracy + 0.08


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    table, model, held_out, as_if_large
):
    text_by_lang = dict(
        collect_sorted_rows(
            held_out.groupBy("lang").agg(
                F.left(F.max_by("text", "n_chars"), F.lit(2000))
            )
        )
    )
    lang_by_host = {
        "a.one.com": "fr",
        "b.one.com": "de",
        "two.com": "es",
        "c.xyz": "de",
        "big.com": "en",
    }
    crawl_rows = [
        ("", f"http://{host}/", text_by_lang[lang])
        for host, lang in lang_by_host.items()
        for _ in range(60 if lang == "en" else 20)
    ]
    cases = {
        "text": ("http://a.one.com/", f"<html lang='fr'>{text_by_lang['es']}", "es"),
        "markup": ("http://new.org/", '<HTML class="x" LANG="ES-mx">', "es"),
        "host": ("https://user@A.one.com:8080/", "<p>1 2 3</p>", "fr"),
        "domain": ("http://new.two.com/", "", "es"),
        "learned suffix": ("http://new.xyz/", None, "de"),
        "country suffix": ("http://new.fr/", "<html lang=tlh>", "fr"),
        "crawl": (None, None, "en"),
    }
    pages = table(
        PAGE_SCHEMA,
        crawl_rows + [(name, url, html) for name, (url, html, _) in cases.items()],
    )
    result_df = (
        identify_languages(pages, model)
        .filter("page_id <> ''")
        .select("page_id", "lang")
    )
    assert_rows(result_df, [(name, case[2]) for name, case in cases.items()])


def test_extracts_visible_text(table):
    pages = [
        "<p>a&amp;b</p><script>x='</p>'</script><!-- c --><NAV>d</nav>e",
        "f<style>" * 200_000,
    ]
    result_df = table("html string", [(page,) for page in pages]).select(
        extract_visible_text(F.col("html"))
    )
    assert [text.split() for (text,) in collect_sorted_rows(result_df)] == [
        ["a", "b", "e"],
        ["f"],
    ]


def test_text_after_unclosed_and_custom_elements_is_kept(table):
    expected_by_html = {
        "a<nav-bar>b</nav-bar>c<style-box>d</style-box>e": "abcde",
        "a<nav>b<aside class=x>c<FOOTER>d": "abcd",
        "a<nav>b<nav>x</nav>c": "abc",
        "a<aside>x<aside>x</aside>x<!-- <aside> --></aside >b": "ab",
        "a<nav>" * 50_000: "a" * 50_000,
        "<nav>" + "<b>x</b>" * 50_000 + "</nav>a": "a",
    }
    pages = table("number int, html string", list(enumerate(expected_by_html)))
    result_df = pages.select("number", extract_visible_text(F.col("html")))
    assert [
        "".join(text.split()) for _, text in collect_sorted_rows(result_df)
    ] == list(expected_by_html.values())


def test_handles_edge_case_rows(odd_docs, odd_rows):
    result_df = identify_languages(
        odd_docs, TextModel.fit(odd_docs), "doc_id", "source", "text"
    )
    assert_rows(
        result_df.select("doc_id", "lang", "probability"),
        [(row[0], "en", 1.0) for row in odd_rows],
    )


def test_handles_empty_tables(table, model, no_docs):
    assert not identify_languages(table(PAGE_SCHEMA, []), model).collect()
    result_df = identify_languages(
        table(PAGE_SCHEMA, [("p", "http://x/", "words")]), TextModel.fit(no_docs)
    )
    assert_rows(result_df, [("p", "x", None, None, None, None)])


def test_page_languages_query_matches_language_in_url(spark):
    input_dir = data_dir("sf0.01")
    result_df = page_languages(spark, input_dir).join(
        read_table(spark, input_dir, "pages"), "page_id", "full"
    )
    assert np.mean([f"/{row.lang}/" in row.url for row in result_df.collect()]) >= 0.98
