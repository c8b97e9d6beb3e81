"""Test license detection on licenses embedded in synthetic text."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_from_texts,
    generate_prose,
)
from tripmarts.llm.license_templates import LicenseTemplate, standard_templates
from tripmarts.llm.licenses import LicenseScanner, scan_licenses

TEMPLATES = standard_templates()
FULL_TEXTS = dict(reversed(TEMPLATES))
# This GPL version is fictitious.
UNKNOWN_VERSION = "Offered under the GNU General Public License, version 9."


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner(TEMPLATES)


def get_license_statuses(findings):
    return [(finding.license, finding.status) for finding in findings]


def test_detects_every_template_rewrapped_in_comment(scan):
    rng = random.Random(0)
    for name, license_text in TEMPLATES * 3:
        comment = textwrap.indent(
            "\n".join(textwrap.fill(line, 70) for line in license_text.splitlines()),
            " * ",
        )
        assert get_license_statuses(
            scan(f"{generate_prose(rng, 30)}\n{comment}\n{generate_prose(rng, 30)}")
        ) == [(name, "exact")], license_text


def test_detects_all_licenses_in_long_notice_file_in_order(scan):
    sampled_templates = random.Random(1).choices(TEMPLATES[:8] * 10 + TEMPLATES, k=120)
    assert get_license_statuses(
        scan("\n\n".join(text for _, text in sampled_templates))
    ) == [(name, "exact") for name, _ in sampled_templates]


def test_custom_copyright_holder_is_reported_as_variant(scan):
    # The company name is fictitious.
    [finding] = scan(
        FULL_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder nor", "Zorblat Ltd nor"
        )
    )
    assert get_license_statuses([finding]) == [("BSD-3-Clause", "variant")]
    assert finding.differences == [("the copyright holder", "zorblat ltd")]


def test_significant_word_change_is_reported_as_altered(scan):
    # The license text is deliberately corrupted.
    [finding] = scan(
        FULL_TEXTS["MIT"].replace("is hereby granted", "is hereby NOT granted")
    )
    assert (finding.status, finding.differences) == ("altered", [("", "not")])
    assert [finding.status for finding in scan(UNKNOWN_VERSION)] == ["altered"]


def test_license_keywords_alone_produce_no_findings(scan):
    assert (
        scan(
            "You need a license to drive under the bridge. Permission is granted by the copyright office."
        )
        == []
    )


def test_annotates_documents_with_confirmed_licenses(spark):
    prefix = "Ünï " + generate_prose(random.Random(2), 20_000) + " Licensed "
    notice = "under CC BY-NC 4.0"
    dual_license = (
        "Released under the MIT Licence, or under the Apache License, Version 2.0."
    )
    docs = make_documents_from_texts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            dual_license,
            dual_license,
            UNKNOWN_VERSION,
            prefix + notice,
        ],
    )
    scanned_df = scan_licenses(docs.withColumn("licenses", lit("old")))
    assert column(scanned_df, "licenses") == [[]] * len(EDGE_CASE_TEXTS) + [
        ["Apache-2.0", "MIT"]
    ] * 2 + [[], ["CC-BY-NC-4.0"]]
    [finding] = column(scanned_df, "license_findings")[-1]
    assert (prefix + notice)[finding.start : finding.end] == notice


def test_rejects_template_without_cue(spark):
    with pytest.raises(ValueError, match="No cue"):
        scan_licenses(
            make_documents_from_texts(spark, []),
            [LicenseTemplate("Own", "Do what you like.")],
        )
