"""Reading landed raw tables and decoding landed lookup responses."""
