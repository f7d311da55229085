"""Readers and writers: raw captures, topics, files and stores."""
