from starlens.session import apply_settings, large_scale_settings


def test_settings_apply_to_a_running_session(spark):
    settings = large_scale_settings(8)
    before = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(spark, settings)
    try:
        for key, value in settings.items():
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
