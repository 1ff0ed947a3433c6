"""Functions found in C, C++ and Python source text, with counts worked out by hand."""

from auditlens.functions.source_scan import _blocks, c_functions, py_functions, sniff_language

SCOPES = """
namespace outer { namespace inner {
struct Point { int x; int y; };
static const int table[] = { 1, 2 };
class Shape : public Base {
public:
    Shape(int n) : size(n), parts{n} { if (n) { grow(); } }
    ~Shape() {}
    int area() const noexcept(true) { return size; }
    bool operator==(const Shape& o) const { return size == o.size && parts == o.parts; }
};
}}
extern "C" {
int plain(int a) { return a ? 1 : 0; }
}
outer::Thing::Thing(int a) : b(a) { }
enum Colour { RED };
struct Point *make(void) { return 0; }
"""


def test_functions_inside_scopes_are_found():
    found = [(name, complexity) for name, _, _, _, complexity, _ in c_functions(SCOPES)]
    assert found == [
        ("Shape", 2),
        ("~Shape", 1),
        ("area", 1),
        ("operator==", 2),
        ("plain", 2),
        ("outer::Thing::Thing", 1),
        ("make", 1),
    ]


def test_lines_and_tokens_of_a_method():
    assert c_functions("class A {\n  int f(int a)\n  {\n    // note\n    return a;\n  }\n};\n") == [("f", 2, 6, 4, 1, 10)]


def test_unclosed_and_stray_braces_end_quietly():
    assert c_functions("}} int f() { if (1) {") == [("f", 1, 1, 1, 2, 9)]
    assert c_functions("{") == c_functions(") {") == c_functions("") == []


def test_language_of_content():
    split_def = b"def f(\n    a,\n    b,\n):\n    x = 1;\n    return x\n"
    assert sniff_language(split_def) == "python"
    assert [f[0] for f in py_functions(split_def.decode())] == ["f"]
    assert sniff_language(b"#include <a.h>\n/*\ndef f(x):\n*/\nint f(void) { return 0; }\n") == "c"
    assert sniff_language(b"class A : public B {\n  int x;\n};\n") == "c"
    assert sniff_language(b"a\x00b") == sniff_language(None) == "other"


FORMS = """
auto size(int a) -> std::vector<int> { return {a}; }
int old_style(a, b) int a; char *b; { return a ? 1 : 2; }
int marked(void) __attribute__((noinline)) { return 0; }
#ifdef WIDE
int twice(long a) {
#else
int twice(int a) {
#endif
  if (a) { return 1; }
  return 0;
}
#if A
int one(void) { return 1; }
#elif B
int two(void) { return 2; }
#endif
int last(int a);
int values[] = { 1, 2 };
struct point { int x; };
static int after(void) { return 0; }
"""


def test_other_forms_of_c_functions():
    found = [(name, complexity) for name, _, _, _, complexity, _ in c_functions(FORMS)]
    assert found == [("size", 1), ("old_style", 2), ("marked", 1), ("twice", 2), ("one", 1), ("two", 1), ("after", 1)]


def test_braces_are_paired_in_one_pass():
    braces = [("op", b, 1, 1) for b in "}{{}{"]
    assert _blocks(braces) == [(1, 4), (2, 3), (4, 4)]


def test_string_prefixes_and_words_with_the_same_letters():
    text = "def f(b, rb, used):\n    return b'if' + Rb\"or\" + u'''and\n''' if used else fur(r'\\'', rb)\n"
    assert py_functions(text) == [("f", 1, 3, 3, 2, 25)]
