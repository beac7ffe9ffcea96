"""Helpers that tasks apply to one picture: a ``uint8`` array of height x width x channels, blue first."""
