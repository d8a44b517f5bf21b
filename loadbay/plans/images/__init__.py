"""Pack labelled images into TFRecord files and validate the inputs and outputs."""
