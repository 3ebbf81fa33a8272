"""Load a transformer, or any other sequence classifier exported to ONNX, as a batch teacher."""

from __future__ import annotations

import importlib
import uuid

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from stillroom.operators.subwords import BatchTeacher
from stillroom.sources import files


def load_onnx_teacher(spark: SparkSession, path: str) -> BatchTeacher:
    """Distribute a single-file ONNX model to the executors and return its inference function.

    Executors need ``onnxruntime``, and each task loads the model once. The model takes
    ``input_ids`` and optionally ``attention_mask`` and ``token_type_ids``, all as 64-bit integers,
    and its first output is the logits.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no teacher at {path}")
    # Use a unique name: Spark identifies distributed files by name, and most are called model.onnx.
    filename = f"teacher-{uuid.uuid4().hex}.onnx"
    staged_path = f"{files.output_dir(spark, None)}/{filename}"
    files.copy(spark, path, staged_path)
    spark.sparkContext.addFile(staged_path)
    session = None

    def predict_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        nonlocal session
        if session is None:
            ort = importlib.import_module("onnxruntime")
            session_options = ort.SessionOptions()
            session_options.intra_op_num_threads = TaskContext.get().cpus()
            session = ort.InferenceSession(SparkFiles.get(filename), session_options)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            arg.name: inputs[arg.name].astype(np.int64) for arg in session.get_inputs()
        }
        return session.run(None, input_feed)[0]

    return predict_logits
