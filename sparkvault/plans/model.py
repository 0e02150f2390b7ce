"""The social network's staging tables and Data Vault model, declared as specs.

Four staging tables (users, groups, dialogs, group_log) feed 3 hubs, 4 links and
7 satellites. Every vault table carries ``load_dt`` and ``load_src`` plus a
stored ``load_date`` partition, and is bucketed and sorted by the key its
loaders and readers join on.
"""

from __future__ import annotations

import datetime as _dt

from sparkvault.spec import (HubSpec, Layout, LinkRef, LinkSpec, SatelliteSpec, TableSpec,
                             VaultModel)

# ---------------------------------------------------------------- staging
USERS = TableSpec(
    name="users",
    columns=(("id", "bigint"), ("chat_name", "string"), ("registration_dt", "timestamp_ntz"),
             ("country", "string"), ("age", "bigint")),
    required=("id",),
    primary_key=("id",),
    widths=(("chat_name", 200), ("country", 200)),
    layout=Layout(bucket_by=("id",), sort_by=("id",)),
)
GROUPS = TableSpec(
    name="groups",
    columns=(("id", "bigint"), ("admin_id", "bigint"), ("group_name", "string"),
             ("registration_dt", "timestamp_ntz"), ("is_private", "boolean")),
    required=("id", "admin_id"),
    primary_key=("id",),
    widths=(("group_name", 100),),
    foreign_keys=(("admin_id", "users", "id"),),
    layout=Layout(bucket_by=("id",), sort_by=("id", "admin_id")),
)
DIALOGS = TableSpec(
    name="dialogs",
    columns=(("message_id", "bigint"), ("message_ts", "timestamp_ntz"), ("message_from", "bigint"),
             ("message_to", "bigint"), ("message", "string"), ("message_group", "bigint")),
    required=("message_id", "message_ts", "message_from", "message_to"),
    widths=(("message", 1000),),
    foreign_keys=(("message_from", "users", "id"), ("message_to", "users", "id"),
                  ("message_group", "groups", "id")),
    layout=Layout(sort_by=("message_id",), partition_by="message_ts", ordered=True),
)
GROUP_LOG = TableSpec(
    name="group_log",
    columns=(("group_id", "bigint"), ("user_id", "bigint"), ("user_id_from", "bigint"),
             ("event", "string"), ("event_dt", "timestamp_ntz")),
    required=("group_id", "user_id"),
    widths=(("event", 20),),
    foreign_keys=(("group_id", "groups", "id"), ("user_id", "users", "id"),
                  ("user_id_from", "users", "id")),
    layout=Layout(bucket_by=("group_id",), sort_by=("group_id",), partition_by="event_dt"),
)
STAGING = (USERS, GROUPS, DIALOGS, GROUP_LOG)
STAGING_BY_NAME = {t.name: t for t in STAGING}

# Stored table names of the staging tables, by staging name.
STAGING_TABLE_FILES = {"users": "chat_users", "groups": "chat_groups",
                       "dialogs": "dialogs", "group_log": "group_log"}

# ---------------------------------------------------------------- vault
AUDIT_COLUMNS = (("load_dt", "timestamp_ntz"), ("load_src", "string"))


def _vault_table(name, columns, key, required, widths=(), foreign_keys=(), internal=()):
    return TableSpec(
        internal=tuple(internal),
        name=name,
        columns=tuple(columns) + AUDIT_COLUMNS,
        required=tuple(required),
        primary_key=(key,) if key else (),
        widths=tuple(widths) + (("load_src", 20),),
        foreign_keys=tuple(foreign_keys),
        layout=Layout(bucket_by=(columns[0][0],), sort_by=(columns[0][0],),
                      partition_by="load_dt"),
    )


H_USERS = HubSpec(
    table=_vault_table("h_users", (("hk_user_id", "bigint"), ("user_id", "bigint"),
                                   ("registration_dt", "timestamp_ntz")),
                       "hk_user_id", ("hk_user_id",)),
    key="hk_user_id", business_key="user_id", source="users", source_key="id",
    attributes=(("registration_dt", "registration_dt"),),
)
H_GROUPS = HubSpec(
    table=_vault_table("h_groups", (("hk_group_id", "bigint"), ("group_id", "bigint"),
                                    ("registration_dt", "timestamp_ntz")),
                       "hk_group_id", ("hk_group_id",)),
    key="hk_group_id", business_key="group_id", source="groups", source_key="id",
    attributes=(("registration_dt", "registration_dt"),),
)
H_DIALOGS = HubSpec(
    table=_vault_table("h_dialogs", (("hk_message_id", "bigint"), ("message_id", "bigint"),
                                     ("datetime_ts", "timestamp_ntz")),
                       "hk_message_id", ("hk_message_id",)),
    key="hk_message_id", business_key="message_id", source="dialogs", source_key="message_id",
    attributes=(("datetime_ts", "message_ts"),),
)

L_ADMINS = LinkSpec(
    table=_vault_table("l_admins", (("hk_l_admin_id", "bigint"), ("hk_user_id", "bigint"),
                                    ("hk_group_id", "bigint")),
                       "hk_l_admin_id", ("hk_l_admin_id", "hk_user_id", "hk_group_id"),
                       foreign_keys=(("hk_user_id", "h_users", "hk_user_id"),
                                     ("hk_group_id", "h_groups", "hk_group_id"))),
    key="hk_l_admin_id", source="groups",
    refs=(LinkRef("h_groups", "id", "hk_group_id", same_source=True),
          LinkRef("h_users", "admin_id", "hk_user_id")),
)
L_USER_MESSAGE = LinkSpec(
    table=_vault_table("l_user_message", (("hk_l_user_message", "bigint"), ("hk_user_id", "bigint"),
                                          ("hk_message_id", "bigint")),
                       "hk_l_user_message", ("hk_l_user_message", "hk_user_id", "hk_message_id"),
                       foreign_keys=(("hk_user_id", "h_users", "hk_user_id"),
                                     ("hk_message_id", "h_dialogs", "hk_message_id"))),
    key="hk_l_user_message", source="dialogs",
    refs=(LinkRef("h_users", "message_from", "hk_user_id"),
          LinkRef("h_dialogs", "message_id", "hk_message_id", same_source=True)),
)
L_GROUPS_DIALOGS = LinkSpec(
    table=_vault_table("l_groups_dialogs", (("hk_l_groups_dialogs", "bigint"),
                                            ("hk_message_id", "bigint"), ("hk_group_id", "bigint")),
                       "hk_l_groups_dialogs", ("hk_l_groups_dialogs", "hk_message_id", "hk_group_id"),
                       foreign_keys=(("hk_message_id", "h_dialogs", "hk_message_id"),
                                     ("hk_group_id", "h_groups", "hk_group_id"))),
    key="hk_l_groups_dialogs", source="dialogs",
    refs=(LinkRef("h_dialogs", "message_id", "hk_message_id", same_source=True),
          LinkRef("h_groups", "message_group", "hk_group_id")),
)
L_USER_GROUP_ACTIVITY = LinkSpec(
    table=_vault_table("l_user_group_activity", (("hk_l_user_group_activity", "bigint"),
                                                 ("hk_user_id", "bigint"), ("hk_group_id", "bigint")),
                       "hk_l_user_group_activity",
                       ("hk_l_user_group_activity", "hk_user_id", "hk_group_id"),
                       foreign_keys=(("hk_user_id", "h_users", "hk_user_id"),
                                     ("hk_group_id", "h_groups", "hk_group_id"))),
    key="hk_l_user_group_activity", source="group_log",
    refs=(LinkRef("h_users", "user_id", "hk_user_id"),
          LinkRef("h_groups", "group_id", "hk_group_id")),
)

S_ADMINS = SatelliteSpec(
    table=_vault_table("s_admins", (("hk_admin_id", "bigint"), ("is_admin", "boolean"),
                                    ("admin_from", "timestamp_ntz")),
                       None, ("hk_admin_id",),
                       foreign_keys=(("hk_admin_id", "l_admins", "hk_l_admin_id"),)),
    kind="link", key="hk_admin_id", parent="l_admins",
    attributes=(("admin_from", "registration_dt"),),
    constants=(("is_admin", True),),
    lookup_hub="h_groups", lookup_key="hk_group_id",
)
S_GROUP_NAME = SatelliteSpec(
    table=_vault_table("s_group_name", (("hk_group_id", "bigint"), ("group_name", "string")),
                       None, ("hk_group_id",), widths=(("group_name", 100),),
                       foreign_keys=(("hk_group_id", "h_groups", "hk_group_id"),)),
    kind="snapshot", key="hk_group_id", parent="h_groups", source="groups", source_key="id",
    attributes=(("group_name", "group_name"),),
)
S_GROUP_PRIVATE_STATUS = SatelliteSpec(
    table=_vault_table("s_group_private_status", (("hk_group_id", "bigint"), ("is_private", "bigint")),
                       None, ("hk_group_id",),
                       foreign_keys=(("hk_group_id", "h_groups", "hk_group_id"),)),
    kind="snapshot", key="hk_group_id", parent="h_groups", source="groups", source_key="id",
    attributes=(("is_private", "is_private"),),
    casts=(("is_private", "bigint"),),
)
S_USER_CHATINFO = SatelliteSpec(
    table=_vault_table("s_user_chatinfo", (("hk_user_id", "bigint"), ("chat_name", "string")),
                       None, ("hk_user_id",), widths=(("chat_name", 200),),
                       foreign_keys=(("hk_user_id", "h_users", "hk_user_id"),)),
    kind="snapshot", key="hk_user_id", parent="h_users", source="users", source_key="id",
    attributes=(("chat_name", "chat_name"),),
)
S_USER_SOCDEM = SatelliteSpec(
    table=_vault_table("s_user_socdem", (("hk_user_id", "bigint"), ("country", "string"),
                                         ("age", "bigint")),
                       None, ("hk_user_id",), widths=(("country", 200),),
                       foreign_keys=(("hk_user_id", "h_users", "hk_user_id"),)),
    kind="snapshot", key="hk_user_id", parent="h_users", source="users", source_key="id",
    attributes=(("country", "country"), ("age", "age")),
)
# Each delivered row's group is kept too (internal), so a sender is credited to
# the group its own row names even when a message id is delivered several times
# with different senders or groups.
S_DIALOG_INFO = SatelliteSpec(
    table=_vault_table("s_dialog_info", (("hk_message_id", "bigint"), ("message", "string"),
                                         ("message_from", "bigint"), ("message_to", "bigint"),
                                         ("message_group", "bigint")),
                       None, ("hk_message_id",), widths=(("message", 1000),),
                       foreign_keys=(("hk_message_id", "h_dialogs", "hk_message_id"),),
                       internal=("message_group",)),
    kind="snapshot", key="hk_message_id", parent="h_dialogs", source="dialogs",
    source_key="message_id",
    attributes=(("message", "message"), ("message_from", "message_from"),
                ("message_to", "message_to"), ("message_group", "message_group")),
)
# The vault narrows the event width from 20 to 15; values are never cut, an
# audit reports the longer ones instead.
S_AUTH_HISTORY = SatelliteSpec(
    table=_vault_table("s_auth_history", (("hk_l_user_group_activity", "bigint"),
                                          ("user_id_from", "bigint"), ("event", "string"),
                                          ("event_dt", "timestamp_ntz")),
                       None, ("hk_l_user_group_activity",), widths=(("event", 15),),
                       foreign_keys=(("hk_l_user_group_activity", "l_user_group_activity",
                                      "hk_l_user_group_activity"),)),
    kind="event", key="hk_l_user_group_activity", parent="l_user_group_activity",
    source="group_log",
    attributes=(("user_id_from", "user_id_from"), ("event", "event"), ("event_dt", "event_dt")),
)

SOCIAL_VAULT = VaultModel(
    hubs=(H_USERS, H_GROUPS, H_DIALOGS),
    links=(L_ADMINS, L_USER_MESSAGE, L_GROUPS_DIALOGS, L_USER_GROUP_ACTIVITY),
    satellites=(S_ADMINS, S_GROUP_NAME, S_GROUP_PRIVATE_STATUS, S_USER_CHATINFO, S_USER_SOCDEM,
                S_DIALOG_INFO, S_AUTH_HISTORY),
)
VAULT_TABLE_NAMES = tuple(t.name for t in SOCIAL_VAULT.tables)

# Load time the packaged jobs use unless given one: a fixed value keeps their
# output reproducible from run to run.
DEFAULT_LOAD_DT = _dt.datetime(2024, 1, 1)
