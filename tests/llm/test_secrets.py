"""Secrets and what looks like them. All credentials, numbers and names are made up for the tests."""

import base64
import random

import pytest

from starmart.llm import secret_scan

PROSE = ["the", "report", "was", "written", "by", "hand", "and", "kept", "in", "a", "green", "box", "near", "window"]


def words(rng, n):
    return " ".join(rng.choice(PROSE) for _ in range(n))


def masked(spark, texts, schema="doc_id long, text string", extra=()):
    docs = spark.createDataFrame([(i, t, *extra) for i, t in enumerate(texts)], schema)
    after = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs))
    assert after.columns == docs.columns
    return [r.text for r in sorted(after.collect(), key=lambda r: r.doc_id)]


def test_prose_is_left_alone_and_secrets_are_masked(spark):
    texts = {t: t for t in [
        "The secret: patience and hard work.", "Bearer: the man who carries it.", "Auth: Smith wrote this",
        "Token: ring of power", "token = read() and password = os.environ", "card 4337166598464399 and 4337-1665-9846-4399",
        "see commit 1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae", "files/report2023/page-of-the-report_12.html"]}
    texts |= {
        "my bare key q8ZtR4vLw2XnB7sKd9FhJ3mPc6YgT1uE is here": "my bare key [secret] is here",
        "password = hunter2": "password = [secret]",
        'the "password": "green box in a window"': 'the "password": "[secret]"'}
    assert masked(spark, texts) == list(texts.values())


def test_recall_and_precision_on_planted_findings(spark):
    rng, docs, secret = random.Random(31), [], set()
    for i in range(1200):
        token = base64.b64encode(rng.randbytes(30)).decode().translate({43: "x", 47: "y"})[:rng.randint(20, 40)]
        digits = str(rng.randrange(10 ** 15, 10 ** 16))
        planted = [f'api_key = "{token}"', f"auth: {rng.randbytes(16).hex()}", f"password={rng.choice(PROSE)}{rng.randrange(99)}",
                   f"found {token} there", f'secret="{rng.randbytes(9).hex()}"']
        harmless = [f"card {digits}", f"secret: {rng.choice(PROSE)}", f"checksum {rng.randbytes(20).hex()}",
                    f"/{rng.choice(PROSE)}/{rng.choice(PROSE)}{i}/{rng.choice(PROSE)}-{digits[:4]}.png", f"token = {rng.choice(PROSE)}.value"]
        bad = i % 3 == 0
        secret |= {i} if bad else set()
        docs.append((i, f"{words(rng, 9)} {rng.choice(planted if bad else harmless)} {words(rng, 9)}"))
    found = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(found & secret) >= 0.9 * len(secret)
    assert len(found & secret) >= 0.9 * len(found)


def test_clashing_column_names(spark):
    schema = "doc_id long, text string, secrets string, secret_doc int, SECRETS_ string"
    assert masked(spark, ["password = hunter2", None, ""], schema, ("a", 1, "b")) == ["password = [secret]", None, ""]


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_reviewed_findings_with_one_label_drop_nothing(spark, label):
    labelled = spark.createDataFrame([("abc", "token = ", "", label)], "value string, before string, after string, label double")
    docs = spark.createDataFrame([(1, "token = abc")], "doc_id long, text string")
    assert [r.value for r in secret_scan.find_secrets(docs, labelled).collect()] == ["abc"]
