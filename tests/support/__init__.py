"""Test helpers: row builders, reference implementations and result comparison."""
