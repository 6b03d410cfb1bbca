"""Test suite for the library. Set ``TEST_DATA_DIR`` to the directory of the sample tables."""
