"""The routes declared in code equal the shipped route specification table."""

from logflow.operators.builtin_routes import standard_routes
from logflow.operators.routing import routes_from_spec
from logflow.sources.archive import read_route_fields


def test_builtin_routes_equal_specification(spark, small_dir):
    spec = routes_from_spec(read_route_fields(spark, small_dir))
    built = standard_routes()
    assert [r.name for r in built] == [r.name for r in spec]
    for a, b in zip(built, spec):
        assert a == b, a.name
