"""Column expressions that call Java methods inside tasks.

SQL's ``java_method`` only supports static methods with simple argument types. These functions also
chain calls on objects, using the Catalyst expressions behind typed Datasets. This lets tasks use
the Hadoop and Parquet libraries with the session's configuration and without a Python worker.

A type is a Java class name or a Spark ``DataType``. A column that holds a Java object can be
passed to other calls and to higher-order functions, but cannot be selected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

Type = str | DataType

_CATALYST_PACKAGE = "org.apache.spark.sql.catalyst"
_EXPRESSIONS_PACKAGE = f"{_CATALYST_PACKAGE}.expressions"


@dataclass(frozen=True)
class JavaCallBuilder:
    """Builds Java calls as columns. A call returns null if its target or any argument is null."""

    spark: SparkSession

    def new(self, class_name: str, *args: Column) -> Column:
        """Instantiate ``class_name``. The constructor must not declare checked exceptions."""
        return self._construct(class_name, self._type(class_name), args)

    def call(
        self, target: Column, method: str, return_type: Type, *args: Column
    ) -> Column:
        """Invoke a deterministic method, whose result depends only on ``target`` and ``args``."""
        return self._invoke(target, method, return_type, args, repeatable=True)

    def static(self, method: str, return_type: Type, *args: Column) -> Column:
        """Invoke a static method by its fully qualified name."""
        class_name, _, method_name = method.rpartition(".")
        invoke_cls = self._named(f"{_EXPRESSIONS_PACKAGE}.objects.StaticInvoke")
        call_args = (
            self._class(class_name),
            self._type(return_type),
            method_name,
            self._expressions(args),
        )
        return self._column(
            invoke_cls(*call_args, self._expressions([]), True, True, True, self._none)
        )

    def text(self, value: Column) -> Column:
        """Return an object's ``toString()`` as a string column."""
        java_string = self.call(value, "toString", "java.lang.String")
        from_string = "org.apache.spark.unsafe.types.UTF8String.fromString"
        return self.static(from_string, StringType(), java_string)

    def elements(self, target: Column, method: str, element_class: str) -> Column:
        """Invoke a method and convert its Java list to an array column of ``element_class``."""
        array_type = self._named("org.apache.spark.sql.types.ArrayType")(
            self._type(element_class), True
        )
        java_list = self.call(target, method, "java.util.List")
        return self._construct(
            f"{_CATALYST_PACKAGE}.util.GenericArrayData", array_type, [java_list]
        )

    def or_null(self, value: Column) -> Column:
        """Return ``value``, or null if evaluating it throws an exception."""
        try_eval_cls = self._named(f"{_EXPRESSIONS_PACKAGE}.TryEval")
        return self._column(try_eval_cls(self._bridge.expression(value._jc)))

    def hadoop_settings(self) -> Column:
        """Return the Hadoop configuration used by the session's readers, including credentials."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        serializable_conf = self._named(
            "org.apache.spark.util.SerializableConfiguration"
        )(hadoop_conf)
        return self.call(
            self._constant(serializable_conf),
            "value",
            "org.apache.hadoop.conf.Configuration",
        )

    def total_before(
        self, amount: Column, group_id: Column | None = None, num_groups: int = 1
    ) -> Column:
        """Return the running total of ``amount`` within the task, excluding the current row.

        This avoids the shuffle a window function would need. If ``group_id`` is given, it must be
        less than ``num_groups`` and each group has its own total. Each task attempt gets its own
        copy of the counters.
        """
        initial_counters = self._named("java.util.concurrent.atomic.AtomicLongArray")(
            num_groups
        )
        counters = self._constant(initial_counters)
        args = [
            F.lit(0) if group_id is None else group_id.cast("int"),
            amount.cast("long"),
        ]
        return self._invoke(counters, "getAndAdd", LongType(), args, repeatable=False)

    def _invoke(
        self, target: Column, method: str, return_type: Type, args, repeatable
    ) -> Column:
        invoke_cls = self._named(f"{_EXPRESSIONS_PACKAGE}.objects.Invoke")
        call_args = (
            method,
            self._type(return_type),
            self._expressions(args),
            self._expressions([]),
        )
        target = self._bridge.expression(target._jc)
        return self._column(invoke_cls(target, *call_args, True, True, repeatable))

    def _construct(self, class_name: str, data_type, args) -> Column:
        new_instance_cls = self._named(f"{_EXPRESSIONS_PACKAGE}.objects.NewInstance")
        call_args = (
            self._class(class_name),
            self._expressions(args),
            self._expressions([]),
        )
        return self._column(new_instance_cls(*call_args, True, data_type, self._none))

    def _constant(self, value) -> Column:
        return self._column(
            self._named(f"{_EXPRESSIONS_PACKAGE}.Literal").fromObject(value)
        )

    def _type(self, kind: Type):
        if isinstance(kind, str):
            return self._named("org.apache.spark.sql.types.ObjectType")(
                self._class(kind)
            )
        return self.spark._jsparkSession.parseDataType(kind.json())

    def _named(self, name: str):
        return getattr(self.spark._jvm, name)

    def _class(self, class_name: str):
        return self._named(class_name)._java_lang_class

    def _expressions(self, columns):
        expressions = [self._bridge.expression(column._jc) for column in columns]
        return self._named("PythonUtils").toSeq(expressions)

    def _column(self, expression) -> Column:
        return Column(self._bridge.column(expression))

    @cached_property
    def _bridge(self):
        return self._named("org.apache.spark.sql.classic.ExpressionUtils")

    @cached_property
    def _none(self):
        return self._named("scala.Option").empty()
