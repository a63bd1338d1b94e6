from tests.conftest import small_dir, spark  # the session of all tests
