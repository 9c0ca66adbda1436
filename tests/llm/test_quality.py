import random
from collections import Counter

import pytest

from halfstar.llm.quality import (
    METRIC_COLUMNS,
    PRIOR_STRENGTH_LIMITS,
    BetaPrior,
    extract_domain,
    evaluate_quality,
)
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def brute_force_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "<é> ", "\n", "a\n", "\t"], k=rng.randrange(30))
        )
        for _ in range(300)
    ]
    rows = [*make_document_rows(texts), *make_edge_case_rows()]
    expected = [(doc_id, *brute_force_measures(text)) for doc_id, text, *_ in rows]
    assert_same_rows(
        evaluate_quality(corpus(spark, rows)).documents.select(
            "doc_id", *METRIC_COLUMNS
        ),
        expected,
    )


def test_blocks_spam_host_but_not_host_with_single_failure(spark, as_if_large):
    rng = random.Random(0)
    counts_by_host = {"spam": (3, 57), "tiny": (0, 1), "huge": (190, 10), None: (1, 30)}
    counts_by_host |= {f"fair{i}": (20 - i % 4, i % 4) for i in range(30)}
    rows = []
    for host, (n_good, n_bad) in counts_by_host.items():
        rows += make_document_rows(
            [prose(rng, 60) for _ in range(n_good)] + ["buy now"] * n_bad,
            len(rows),
            source=host,
        )

    report = evaluate_quality(corpus(spark, rows))
    for host in report.hosts.collect():
        n_good, n_bad = counts_by_host[host.host]
        smoothed_rate = (n_bad + report.prior.mean * report.prior.strength) / (
            n_good + n_bad + report.prior.strength
        )
        assert (host.host_failure_rate, host.host_blocked) == (
            pytest.approx(smoothed_rate),
            host.host == "spam",
        )
    kept_counts = Counter(
        host
        for host, is_kept in to_tuples(report.documents.select("host", "kept"))
        if is_kept
    )
    assert kept_counts == {
        host: n_good
        for host, (n_good, _) in counts_by_host.items()
        if n_good and host != "spam"
    }


def test_reports_names_of_failed_rules(spark):
    words = prose(random.Random(0), 200).split()
    failures_by_text = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        " ".join(words[:60] * 2): ["repeated_words"],
        "### ".join(words): ["symbols"],
        "\nmenu\n".join(
            f"{a} {b} {i}" for i, (a, b) in enumerate(zip(words, words[100:]))
        ): ["repeated_lines"],
        " ".join(word * 8 for word in words): ["word_length"],
    }
    result_df = evaluate_quality(
        corpus(spark, make_document_rows(failures_by_text, source=None))
    ).documents
    assert [row.failed_rules for row in result_df.orderBy("doc_id").collect()] == list(
        failures_by_text.values()
    )


def test_prior_fit_recovers_beta_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.choice([1, 5, 40, 1000]) for _ in range(20_000)]
    hosts = [(n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in sizes]
    prior = BetaPrior.fit(
        create_local_dataframe(spark, hosts, "n_documents bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 1)], [(1, 0), (1, 1)], [(4, 0), (9, 0)], [(10, 5), (10, 4)]]
)
def test_prior_uses_max_strength_without_evidence_of_overdispersion(spark, hosts):
    prior = BetaPrior.fit(
        create_local_dataframe(spark, hosts, "n_documents bigint, n_failed bigint")
    )
    assert prior.strength == PRIOR_STRENGTH_LIMITS[1]


def test_extracts_domain_from_url(spark):
    urls = [
        "https://WWW.Example.com/a?b",
        "http://m.news.example.org:80/",
        "not a url",
        None,
    ]
    domains = create_local_dataframe(spark, zip(urls), "url string").select(
        extract_domain("url")
    )
    assert to_tuples(domains) == [
        ("example.com",),
        ("news.example.org",),
        (None,),
        (None,),
    ]
