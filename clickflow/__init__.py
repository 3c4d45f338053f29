"""Streaming and batch jobs over an online shop's clickstream, sales files and message topic."""

from clickflow.session import build_session
from clickflow.storage import Folder
from clickflow.streaming.runs import StreamRun, await_all

__all__ = ["Folder", "StreamRun", "await_all", "build_session"]
