"""Literals in the forms that code, configuration and markup write them. All credentials are made up for the tests."""

import random
import time

import pytest

from forumlens.llm.assignments import read_pairs
from forumlens.llm.secret_scan import find_secrets, redact

KEY, REST = "Zk9x!Qw83_LmNp47RtYv", "Hd52?Fs06_BcJg81KwXe"


@pytest.mark.parametrize("text", [
    'password = """\n{0}\n"""', "password = '''{0}'''", 'password = b"{0}"', "password = rb'''{0}'''",
    'password = "{0}" + "{1}"', 'password = "{0}" +\n    "{1}"', 'password = "{0}"\n    + "{1}";', '$password = "{0}" . "{1}";',
    'password = ("{0}"\n            "{1}")', 'password = (\n    "{0}"  # first half\n    "{1}"\n)', 'char *password = "{0}"\n    "{1}";',
    'password = "{0}\\\n{1}"', "db.password={0}\\\n    {1}", 'password = \\\n    "{0}"', 'password =\n    "{0}";',
    "password: |\n  {0}\n  {1}\nuser: bob", "spec:\n  - password: >-\n      {0}\n\n      {1}\n    user: bob",
    "<password>{0}</password>", "<db.password type='x'> {0} </db.password>", '<string name="client_secret">{0}</string>',
    '<add key="ApiToken" value="{0}"/>', "- name: DB_PASSWORD\n  value: {0}", '{{"name": "DB_PASSWORD", "value": "{0}"}}',
    'user, password = "admin", "{0}"', 'let (user, password) = ("admin", "{0}");', "user, password, host = 'a', '{0}', 'b'",
    'connect(user, password="{0}")', 'password = passphrase = "{0}"', 'let password = String::from("{0}");',
    'open("Server=db;Uid=bob;Pwd={0};")', 'settings = "Server=db;Pwd={0}"'])
def test_every_form_is_masked_whole(text):
    text = text.format(KEY, REST)
    masked = redact(text, find_secrets(text))
    assert KEY not in masked and REST not in masked and "[secret]" in masked
    for other in ("admin", "bob", "# first half" if "+" in text else "", "host"):
        assert (other in text) == (other in masked)


@pytest.mark.parametrize("text", [
    'user, colour = "admin", "{0}"', 'password = "see the manual"\ncolour = "{0}"', "<colour>{0}</colour>",
    "- name: COLOUR\n  value: {0}", "password:\n  colour: {0}", "password: |\n  see the manual\ncolour: {0}",
    'password = (read())\ncolour = "{0}"', 'password = ""\n"colour" = "{0}"', 'password = "x"\n  "colour": "{0}"'])
def test_other_names_keep_their_literals(text):
    assert find_secrets(text.format(KEY)) == []


def test_pairs_say_where_their_values_are():
    text = 'a = "x" + "y"\nb: c = d\n"e": [1, 2]\nf = `g=h`'
    assert [(p.name, text[p.start:p.end], p.value) for p in read_pairs(text)] == [
        ("a", 'x" + "y', "xy"), ("b", "d", "d"), ("f", "g=h", "g=h"), ("g", "h", "h")]


@pytest.mark.parametrize("unit", [
    "a=", "a = ", "a, ", "a='", 'a="b=\'', '\\"', 'a = "\\"', "a: |\n ", "<a>", "<a b", "a = (", 'a = "b" + ', "a: b<", '"""', "a = '''b", "a\\\n",
    'a = "b"\n ', "a=b\\\n", "a: b | ", "name: value: "])
def test_time_grows_with_the_length_only(unit):
    start = time.process_time()
    list(read_pairs(unit * 40_000))
    assert time.process_time() - start < 4


def test_any_mixture_of_marks_is_read():
    rng = random.Random(3)
    marks = ["a", "key", " ", "\n", "  ", "=", ":", ",", '"', "'", '"""', "`", "\\", "(", ")", "|", ">", "<a>", "</a>", "+", "value", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(marks, k=rng.randrange(25)))
        for pair in read_pairs(text):
            assert 0 <= pair.start <= pair.end <= len(text)
