"""WARC web archives: writing, reading, and a merged index of their captures."""
