"""Data sources: land raw exchange payloads as files and parse them into typed rows."""
