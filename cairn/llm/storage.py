"""Intermediate tables in the folder that the whole cluster shares."""

from cairn.session import new_folder, saved

__all__ = ["new_folder", "saved"]
