"""Values assigned to credential names. All credentials below are made up for the tests."""

from __future__ import annotations

import random

from tenantlens.llm import secret_scan

SECRETS = {
    'password = "hunter2!"': "hunter2!", "DB_PASSWORD=p@ss.w0rd!x": "p@ss.w0rd!x", "api_key: 'QwErTyUiOpAsDf'": "QwErTyUiOpAsDf",
    'passphrase = "correct horse battery"': "correct horse battery", '{"secret":"ab#9.Zq","n":1}': "ab#9.Zq", "pwd => `s3same`": "s3same",
    "my1_long_service_password = Tr0ub4dor&3,": "Tr0ub4dor&3", "password: sunshine\nnext": "sunshine",
    "clone https://ann:s3cr-Tw0rd@git.example/x.git": "s3cr-Tw0rd"}
PLAIN = ["password = None", "token = get_token(name)", "password: ${DB_PASSWORD}", "secret = os.environ['KEY']", 'password = "<your password>"',
         "the secret: she never left the house", 'password = "changeme"', "a word = other", "tokenizer = fast", "if password == '': pass",
         "see https://host.example:8080/a@b", "https://ann:${PASS}@host.example"]


def test_any_value_of_a_credential_name_is_judged(spark):
    rng = random.Random(3)
    tokens = [f'token = "{"".join(rng.choices("0123456789abcdef", k=40))}" and {k:016d} end' for k in range(40)]
    texts = [*SECRETS, *PLAIN, *tokens]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").selectExpr("*", "'src' as source")
    found = {(r.doc_id, texts[r.doc_id][r.start:r.start + r.length]) for r in secret_scan.find_secrets(docs).collect()}
    assert found == {*enumerate(SECRETS.values()), *((k, text[9:49]) for k, text in enumerate(texts) if text in tokens)}
    mended = {r.doc_id: r.text for r in secret_scan.remove_secrets(docs).collect()}
    assert all(mended[k] == text.replace(value, secret_scan.MARK) for k, (text, value) in enumerate(SECRETS.items()))
    assert all(mended[len(SECRETS) + k] == text for k, text in enumerate(PLAIN))
