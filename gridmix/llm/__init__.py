"""Operators for preparing text corpora that language models are trained on."""

import sys

from gridmix.functions.shipping import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
