"""The eleven standard routes as code, for deployments without a route specification table.

Topic names are parameters: learning records, web request logs and service call logs arrive on
three topics whose names differ between deployments. Output columns are the keys in lower case.
"""

from __future__ import annotations

from logflow.operators.routing import Field, Route, RouteSet

# Fields of each route in output order: (payload key, kind, required, text for an absent key).
LEARNING_ROUTES = {
    # route name: (messageTypeId value, fields)
    "guided_learning_actions": ("3", [
        ("actiontime", "time", True, None),
        ("c_time", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("nodeid", "node_step", True, None),
        ("noderelation", "int", False, None),
        ("referenceid", "int", False, None),
        ("resourceid", "long", False, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("userid", "long", True, None),
    ]),
    "course_points": ("4", [
        ("actiontime", "time", True, None),
        ("c_time", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("point", "long", False, None),
        ("resourceid", "long", False, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("userid", "long", False, None),
    ]),
    "paper_marks": ("5", [
        ("actiontime", "time", True, None),
        ("c_time", "time", True, None),
        ("messagetypeid", "int", False, None),
        ("paperid", "long", False, None),
        ("questionid", "long", False, None),
        ("score", "double", False, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("userid", "long", False, None),
    ]),
    "answer_choices": ("6", [
        ("answerid", "long", False, None),
        ("c_time", "time", True, None),
        ("chosetime", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("paperid", "long", False, None),
        ("questionid", "long", True, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("userid", "long", False, None),
    ]),
    "answer_stay_times": ("7", [
        ("c_time", "time", True, None),
        ("leavetime", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("paperid", "long", False, None),
        ("questionid", "team_question", True, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("staytime", "int", False, None),
        ("userid", "long", False, None),
    ]),
    "edition_selections": ("8", [
        ("c_time", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("savetime", "time", True, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("subject_id", "int", False, None),
        ("subject_type", "int", False, None),
        ("sublist", "str", False, ""),
        ("userid", "long", False, None),
        ("version_id", "int", False, None),
    ]),
    "student_actions": ("9", [
        ("c_time", "time", True, None),
        ("jid", "long", False, None),
        ("messagetypeid", "int", True, None),
        ("object_id", "long", False, None),
        ("savetime", "time", True, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("sub_type", "int", False, None),
        ("task_id", "long", False, None),
        ("task_type", "long", False, None),
        ("userid", "long", False, None),
        ("video_position", "long", False, None),
    ]),
    "resource_usage": ("10", [
        ("action_id", "int", False, None),
        ("action_time", "time", True, None),
        ("c_time", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("object_id", "long", False, None),
        ("object_time", "int", False, None),
        ("object_type", "int", False, None),
        ("savetime", "time", True, None),
        ("servid", "int", False, None),
        ("srcid", "int", False, None),
        ("userid", "long", False, None),
    ]),
    "search_saves": ("20", [
        ("appid", "int", False, None),
        ("c_time", "time", True, None),
        ("messagetypeid", "int", True, None),
        ("pointid", "long", False, None),
        ("resourceid", "long", False, None),
        ("searchid", "long", False, None),
        ("type", "int", False, None),
        ("userid", "long", False, None),
    ]),
}

REQUEST_LOG_FIELDS = [
    ("c_time", "time", True, None),
    ("cost_time", "textint", True, None),
    ("faceCostTimeJson", "text", False, ""),
    ("ip", "text", False, ""),
    ("jid", "textint", True, None),
    ("messageFrom", "text", False, ""),
    ("messageTypeId", "text", False, ""),
    ("model_name", "text", True, None),
    ("param_json", "text", False, ""),
    ("project_name", "text", True, None),
    ("school_id", "textint", False, None),
    ("session_id", "text", False, ""),
    ("token", "text", False, ""),
    ("url", "text", True, None),
    ("user_id", "text", False, ""),
]

SERVICE_CALL_FIELDS = [
    ("c_time", "time", True, None),
    ("class", "str", False, ""),
    ("method", "str", False, ""),
    ("params", "str", False, ""),
    ("returnVal", "str", False, ""),
    ("url", "str", False, ""),
]


def _fields(spec) -> tuple[Field, ...]:
    return tuple(Field(key, kind, required, default, key.lower()) for key, kind, required, default in spec)


def standard_routes(
    learning_topic: str = "learning_events",
    request_topic: str = "online_requests",
    service_topic: str = "service_call_logs",
) -> RouteSet:
    """The nine learning record routes (case-folded, selected by type) plus request and service logs."""
    routes = [
        Route(name=name, topic=learning_topic, type_value=type_value, fold_case=True, fields=_fields(spec))
        for name, (type_value, spec) in LEARNING_ROUTES.items()
    ]
    routes.append(Route(name="request_logs", topic=request_topic, fields=_fields(REQUEST_LOG_FIELDS)))
    routes.append(Route(name="service_calls", topic=service_topic, fields=_fields(SERVICE_CALL_FIELDS)))
    return RouteSet(routes)
