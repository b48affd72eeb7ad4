"""Tests for the corpus operators. All texts, chats and vectors in these tests are synthetic."""
