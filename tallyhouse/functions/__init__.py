"""JVM-native column expressions. The ``sql`` module provides SQL equivalents for tests."""
