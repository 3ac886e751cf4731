import json

from hypothesis import given, settings
from hypothesis import strategies as st

from taplist.functions.redact import REDACTED, SECRET_KEYS, redact_text

KEYS = st.sampled_from(["password", "Token", "ACCESSTOKEN", "cookie", "name", "tokens", "pass", "authorization", "x"])
JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=12,
)


def _secret_free(value) -> bool:
    if isinstance(value, dict):
        return all((k.lower() not in SECRET_KEYS or v == REDACTED) and _secret_free(v) for k, v in value.items())
    if isinstance(value, list):
        return all(_secret_free(v) for v in value)
    return True


def _same_shape(before, after) -> bool:
    if isinstance(before, dict):
        return isinstance(after, dict) and before.keys() == after.keys() and all(
            after[k] == REDACTED if k.lower() in SECRET_KEYS else _same_shape(before[k], after[k]) for k in before
        )
    if isinstance(before, list):
        return isinstance(after, list) and len(before) == len(after) and all(map(_same_shape, before, after))
    return before == after


@settings(max_examples=300, deadline=None)
@given(JSON)
def test_redaction_masks_exactly_the_secret_members_and_is_idempotent(value):
    text = json.dumps(value)
    once = redact_text(text)
    parsed = json.loads(once)
    assert _secret_free(parsed)
    assert _same_shape(value, parsed)
    assert redact_text(once) == once
