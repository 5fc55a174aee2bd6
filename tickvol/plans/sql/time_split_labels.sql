SELECT row_id, split_name, label, tau FROM {labelled_rows}
