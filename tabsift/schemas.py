"""Column names of the two workloads, in their fixed field order."""

from __future__ import annotations

# Exam scores: two exam results and the 0/1 outcome of the final exam.
EXAM_FEATURES = ["score1", "score2"]
EXAM_LABEL = "result"

# Network connection records: the 41 features of the KDD Cup 1999 layout in
# field order (feature index 0 to 40), followed by the class label.
CONN_FEATURES = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate",
    "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]
CONN_CATEGORICAL = ["protocol_type", "service", "flag"]
CONN_NUMERIC = [c for c in CONN_FEATURES if c not in CONN_CATEGORICAL]
CONN_LABEL = "label"
CONN_FIELDS = 42

# Dictionary columns: the three categorical features and the label.
DICTIONARY_COLUMNS = CONN_CATEGORICAL + [CONN_LABEL]
